"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Paths of the scratch tables created so far in the innermost ``releasing_scratch`` block.
_scoped_table_paths: ContextVar[list[str]] = ContextVar("made_in_block")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is accessible to every executor."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a Parquet-backed DataFrame that survives executor loss."""
    return _materialize_to_parquet(rows, _new_table_path(rows.sparkSession))


def write_measured(
    rows: DataFrame,
    write: Callable[[DataFrame], DataFrame] = materialize,
    **measures: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` and collect named aggregate metrics in the same pass."""
    observation = Observation()
    written_df = write(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return written_df, observation.get


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that ``materialize`` created inside the block."""
    created_paths: list[str] = []
    token = _scoped_table_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_table_paths.reset(token)
        for path in created_paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = _new_table_path(spark)
    with releasing_scratch(spark):
        return _materialize_to_parquet(compute(), path)


def _new_table_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "rows")
    _scoped_table_paths.get([]).append(path)
    return path


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardwarden-"))
    return sc.getCheckpointDir()
