"""Low-cost approximate checks on incoming data, using HyperLogLog sketches and Bloom filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators import bloom
from cardwarden.operators.constraints import WELL_FORMED
from cardwarden.schema import Table
from cardwarden.storage.warehouse import Draft, Version

# 2**14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Profile each raw field per file date: null count, maximum length and distinct count.

    Only the distinct count is approximate. Rows that couldn't be parsed into fields are excluded.
    """
    parsed_df = df.where("defect IS NULL")
    unpivoted_df = parsed_df.unpivot("file_date", list(fields), "column_name", "text")
    return unpivoted_df.groupBy("file_date", "column_name").agg(
        F.count("*").alias("lines"),
        F.expr("count_if(text IS NULL) AS empty_fields"),
        F.expr("nvl(max(length(text)), 0) AS max_length"),
        F.hll_sketch_estimate(F.hll_sketch_agg("text", _SKETCH_BITS)).alias(
            "distinct_values"
        ),
    )


def key_summary_table(table: Table) -> Table:
    return Table(f"{table.name}_key_summary", bloom.FILTER_FIELDS)


def refresh_key_summary(draft: Draft, table: Table) -> None:
    """Store a Bloom filter of a table's keys, unless the stored one is still current."""
    if not _summary_is_current(draft, table):
        draft.replace(
            key_summary_table(table), bloom.build_filter(draft.read(table), table.key)
        )


def screen_keys(version: Version, table: Table, records_df: DataFrame) -> DataFrame:
    """Return each key of the well-formed records with its ``lines`` and ``maybe_stored`` flag.

    There are no false negatives. Only the Bloom filter is read, not the table.
    """
    if not _summary_is_current(version, table):
        raise ValueError(
            f"the key summary of {table.name} is missing or older than the table"
        )
    key_counts_df = (
        records_df.where(WELL_FORMED)
        .groupBy(table.key)
        .agg(F.count("*").alias("lines"))
    )
    bloom_filter_df = version.read(key_summary_table(table))
    return bloom.with_maybe_present(
        key_counts_df, bloom_filter_df, table.key, "maybe_stored"
    )


def _summary_is_current(version: Version, table: Table) -> bool:
    return version.changed_in(key_summary_table(table)) >= version.changed_in(table)
