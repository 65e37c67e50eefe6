"""Deduplication of records whose key is delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwarden.loading.feeds import LINEAGE_COLUMNS
from cardwarden.operators.constraints import WELL_FORMED
from cardwarden.operators.frames import first_per_key
from cardwarden.operators.joins import lookup_join, filter_by_batch_keys
from cardwarden.operators.sizes import materialize_if_large
from cardwarden.schema import Table
from cardwarden.storage.scratch import materialize


def get_earliest_records(records: DataFrame, table: Table) -> DataFrame:
    """Return the earliest well-formed record for each key, with its lineage columns."""
    valid_records = records.where(WELL_FORMED).select(*table.columns, *LINEAGE_COLUMNS)
    return first_per_key(valid_records, [table.key], LINEAGE_COLUMNS)


def first_deliveries(
    records: DataFrame, stored_rows: DataFrame, table: Table
) -> DataFrame:
    """Return the earliest well-formed record for each key that isn't in ``stored_rows``.

    The stored rows are first filtered to the incoming keys, which avoids shuffling them.
    """
    earliest_records = materialize(get_earliest_records(records, table))
    existing_keys = materialize_if_large(
        filter_by_batch_keys(stored_rows.select(table.key), earliest_records, table.key)
    )
    return lookup_join(earliest_records, existing_keys, table.key, "left_anti")


def get_valid_snapshot_rows(records: DataFrame, table: Table) -> DataFrame:
    """Return the first well-formed row for each key in each daily snapshot."""
    valid_records = records.where(WELL_FORMED).select(
        table.key, *table.attributes, *LINEAGE_COLUMNS
    )
    return first_per_key(valid_records, [table.key, "file_date"], LINEAGE_COLUMNS)
