"""Helpers for running NumPy code over text columns in Spark tasks, in size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import cardwarden
from cardwarden.llm.arrays import lengths_to_offsets
from cardwarden.operators.sizes import estimate_input_bytes
from cardwarden.storage.scratch import new_scratch_path

Columns = Mapping[str, Any]

MEGABYTE = 2**20
# Spark reports at least this size when an input's size is unknown.
_UNKNOWN_SIZE = 2**62
# Parquet compresses natural-language text to about half its raw size.
_COMPRESSION_RATIO = 2
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def annotate(
    df: DataFrame,
    compute_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    keep: Sequence[str] = (),
    reads: Sequence[str] = ("text",),
    slice_bytes: int = MEGABYTE,
) -> DataFrame:
    """Return the ``keep`` columns followed by the ``schema`` columns computed by ``compute_fn``.

    ``compute_fn`` receives batches containing the ``reads`` columns. Each batch holds at most
    ``slice_bytes`` in the first of those columns, or a single oversized row. A computed column
    replaces a ``keep`` column of the same name. If no columns are passed through, ``compute_fn``
    may return any number of rows.
    """
    computed_schema = StructType.fromDDL(schema)
    keep_cols = [name for name in keep if name.lower() not in computed_schema.names]
    input_cols = list(dict.fromkeys([*reads, *keep_cols]))
    arrow_schema = to_arrow_schema(computed_schema)

    def annotate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, reads[0], slice_bytes):
            computed = to_record_batch(compute_fn(batch), arrow_schema)
            columns = [*batch.select(keep_cols).columns, *computed.columns]
            yield pa.RecordBatch.from_arrays(columns, [*keep_cols, *arrow_schema.names])

    output_schema = StructType(
        [*(df.schema[name] for name in keep_cols), *computed_schema.fields]
    )
    return map_batches(
        repartition_if_small(df.select(*map(column, input_cols))),
        annotate_batches,
        output_schema,
    )


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, after shipping this package to the executors.

    The JVM and the Python worker each hold several copies of a batch, so the Arrow batch size
    is set well below Spark's default unless the session has already configured it.
    """
    spark = df.sparkSession
    spark.conf.set(_MAX_BATCH_BYTES_CONF, spark.conf.get(_MAX_BATCH_BYTES_CONF, "8m"))
    ship_package(spark)
    return df.mapInArrow(func, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], name: str, slice_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split batches so that column ``name`` holds at most ``slice_bytes``, or a single value."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[name]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            max_end = (
                np.searchsorted(offsets, offsets[start] + slice_bytes, "right") - 1
            )
            end = max(int(max_end), start + 1)
            yield batch[start:end]
            start = end
        # Arrow's memory pool would otherwise retain freed memory, where NumPy can't reuse it.
        pa.default_memory_pool().release_unused()


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for field in schema
        for values in [columns[field.name]]
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to produce one file split per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_input_bytes(df)
    if 2 * MEGABYTE <= size_bytes <= 4 * MEGABYTE * num_cores:
        return df.repartition(min(size_bytes // MEGABYTE, num_cores))
    return df


def estimate_partition_count(docs: DataFrame, target_bytes: int) -> int:
    """Estimate the partition count that gives about ``target_bytes`` of text per partition."""
    total_bytes = estimate_input_bytes(docs) * _COMPRESSION_RATIO
    if total_bytes >= _UNKNOWN_SIZE:
        total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return total_bytes // target_bytes + 1


def bounded_sample(df: DataFrame, name: str, max_size: int, seed: int) -> list:
    """Sample up to ``max_size`` distinct values of a column, independently of partitioning.

    Selects the values with the lowest hashes. The hash threshold is computed first, so that
    tasks can filter out values that won't be in the sample.
    """
    hashed_df = df.select(
        F.xxhash64(column(name), F.lit(seed)).alias("hash"), column(name)
    )
    max_hash = (
        hashed_df.select("hash")
        .orderBy("hash")
        .limit(max_size)
        .agg(F.max("hash"))
        .first()[0]
    )
    sample_df = (
        hashed_df.where(F.col("hash") <= max_hash)
        .distinct()
        .orderBy("hash")
        .limit(max_size)
    )
    return [row[name] for row in sample_df.collect()]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to current and future executors, so it needn't be installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(cardwarden.__file__).parent
    archive = io.BytesIO()
    # A package imported from an archive was already distributed with ``--py-files``.
    if package_dir.is_dir():
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for source_file in sorted(package_dir.rglob("*.py")):
                zip_file.write(source_file, source_file.relative_to(package_dir.parent))
        path = spark._jvm.org.apache.hadoop.fs.Path(
            f"{new_scratch_path(spark, 'cardwarden')}.zip"
        )
        stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
            path, False
        )
        try:
            stream.write(bytearray(archive.getvalue()))
        finally:
            stream.close()
        spark.sparkContext.addPyFile(path.toString())
    _contexts_with_package.add(spark.sparkContext)
