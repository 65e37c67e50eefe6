"""Validation checks that can reject a load. Each returns rows for the violations table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import date_array
from cardwarden.loading.merging import ExistingKeys
from cardwarden.loading.staging import StagedBatch
from cardwarden.operators.constraints import (
    explode_faults,
    find_duplicate_keys,
    with_foreign_key_faults,
)
from cardwarden.operators.frames import single_row_frame, union_all
from cardwarden.operators.frequent import find_hot_keys
from cardwarden.operators.joins import (
    keys_in_use,
    lookup_join,
    join_without_broadcast,
    salted_lookup_join,
)
from cardwarden.operators.snapshots import find_dropped_keys
from cardwarden.schema import BANK_TABLES, Field, Table, plain_fields
from cardwarden.session import map_concurrently
from cardwarden.storage.indexes import ForeignKeyIndex
from cardwarden.storage.scratch import materialize, write_measured
from cardwarden.storage.warehouse import Draft, Version

# Violations from the last load; empty if it succeeded. The 'foreign_key' check reports an incoming
# orphan row under its own table, and a missing key that stored rows reference under the parent table.
VIOLATIONS = Table(
    "load_violations",
    plain_fields(
        table_name="string",
        check_name="string",
        column_name="string",
        key_value="string",
        file_date="date",
        file_path="string",
        row_no="bigint",
    ),
)

BatchCheck = Callable[[StagedBatch, Draft], DataFrame]


@dataclass(frozen=True)
class UnmatchedForeignKeys:
    """The ``values`` of foreign key ``field`` in ``table`` that would have no parent after a load.

    ``stored`` and ``delivered`` count the values found in stored rows and in batch rows, flagged by
    the ``_stored`` and ``_delivered`` columns. The load may still remove the child rows as well.
    ``parents_leaving`` counts stored parent keys deleted from the source, referenced or not.
    """

    table: Table
    field: Field
    values: DataFrame
    stored: int
    delivered: int
    parents_leaving: int


def violation_counts(version: Version) -> DataFrame:
    """Count the last load's ``violations`` by table, check and column."""
    grouped = version.read(VIOLATIONS).groupBy(
        "table_name", "check_name", "column_name"
    )
    return grouped.agg(F.count("*").alias("violations"))


def find_batch_violations(batch: StagedBatch) -> Iterator[DataFrame]:
    """Yield violations within a batch: incomplete input, malformed rows or duplicate keys per day."""
    table = batch.table
    if batch.gap:
        file_date = F.lit(batch.days[0] if batch.days else None).alias("file_date")
        yield _to_violation_rows(
            single_row_frame(batch.rows.sparkSession).select(file_date),
            table,
            batch.gap,
            "*",
        )
    if batch.malformed:
        yield _to_violation_rows(explode_faults(batch.rows), table)
    if batch.size > 1:
        key_columns = ["file_date", table.key] if batch.days else [table.key]
        duplicate_keys, metrics = write_measured(
            find_duplicate_keys(batch.rows, key_columns), keys=F.count("*")
        )
        if metrics["keys"]:
            duplicate_rows = lookup_join(
                batch.rows, duplicate_keys, key_columns, "left_semi"
            )
            yield _to_violation_rows(duplicate_rows, table, "unique_key", table.key)
    if table.is_dimension and len(batch.days) > 1 and not batch.gap:
        file_dates = F.explode(date_array(batch.days)).alias("file_date")
        expected_days = single_row_frame(batch.rows.sparkSession).select(file_dates)
        empty_days = expected_days.subtract(batch.rows.select("file_date").distinct())
        yield _to_violation_rows(empty_days, table, "empty_source", "*")


def parent_exists_check(column: str, parent_keys: DataFrame) -> BatchCheck:
    """Build a check that each batch row's ``column`` value exists in ``parent_keys``.

    ``parent_keys`` must have that column, plus ``file_date`` if a parent is valid only for its day.
    """
    return lambda batch, _: _orphan_violations(
        batch.rows, batch.table, column, parent_keys
    )


def restrict_delete_check(child: Table, column: str) -> BatchCheck:
    """Build a check that no snapshot in a batch deletes a key referenced by stored ``child`` rows."""

    def check(batch: StagedBatch, draft: Draft) -> DataFrame:
        key = batch.table.key
        dropped_keys = materialize(
            find_dropped_keys(draft.read(batch.table), batch.rows, key, batch.days)
        )
        referenced_keys = find_referenced_keys(
            draft, child, column, dropped_keys.select(key)
        )
        blocked_deletes = dropped_keys.join(
            referenced_keys, key, "left_semi"
        ).withColumnRenamed(key, "key_value")
        return _to_violation_rows(blocked_deletes, batch.table, "foreign_key", key)

    return check


def find_referenced_keys(
    draft: Draft, child: Table, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Filter a small set of ``parent_keys`` to those that stored ``child`` rows reference in ``column``."""
    if child.partition:
        index = ForeignKeyIndex(child, column)
        index.update(draft)
        parent_keys = keys_in_use(parent_keys, index.values(draft), column)
        if index.is_exact(draft):
            return parent_keys
    return keys_in_use(parent_keys, draft.read(child), column)


def unmatched_values(
    version: Version, batches: Sequence[StagedBatch]
) -> list[UnmatchedForeignKeys]:
    """Find each foreign key's values that would have no parent after the batches are merged."""
    batch_by_table = {batch.table: batch for batch in batches}
    tables = dict.fromkeys([*BANK_TABLES, *batch_by_table])
    foreign_keys = [(table, field) for table in tables for field in table.foreign_keys]
    return map_concurrently(
        version.spark,
        lambda fk: _find_unmatched_keys(version, *fk, batch_by_table),
        foreign_keys,
    )


def find_foreign_key_violations(
    version: Version,
    batches: Sequence[StagedBatch],
    existing_keys: Mapping[Table, ExistingKeys],
    unmatched_keys: Sequence[UnmatchedForeignKeys],
) -> Iterator[DataFrame]:
    """Yield every foreign key violation the merge would cause, regardless of other violations.

    An invalid row still counts as a parent. Facts in ``existing_keys`` that the merge will ignore
    are skipped. So are a dimension's stored rows if its input is incomplete, since any of them
    might be deleted.
    """
    batch_by_table = {batch.table: batch for batch in batches}
    for unmatched in unmatched_keys:
        table = unmatched.table
        column = unmatched.field.name
        parent = unmatched.field.parent
        batch = batch_by_table.get(table)
        if unmatched.stored and not (batch and batch.gap and table.is_dimension):
            missing_keys = unmatched.values.where("_stored").select(column)
            referenced_keys = _find_retained_references(
                version, table, batch, missing_keys
            ).toDF("key_value")
            yield _to_violation_rows(referenced_keys, parent, "foreign_key", parent.key)
        if unmatched.delivered:
            rows = batch.rows
            if not _overwrites_existing(batch):
                rows = lookup_join(
                    rows, existing_keys[table].keys, table.key, "left_anti"
                )
            orphans = _semi_join_values(
                rows, unmatched.values.where("_delivered").select(column), "key_value"
            )
            yield _to_violation_rows(orphans, table, "foreign_key", column)


def _find_unmatched_keys(
    version: Version,
    table: Table,
    field: Field,
    batch_by_table: Mapping[Table, StagedBatch],
) -> UnmatchedForeignKeys:
    """Compare all key sets in one aggregation, so each is shuffled once and none is collected."""
    column, parent = field.name, field.parent
    child_batch = batch_by_table.get(table)
    parent_batch = batch_by_table.get(parent)
    references = (
        ForeignKeyIndex(table, column).values(version)
        if table.partition
        else version.read(table)
    )
    key_sets = {
        "_stored": references.select(column),
        "_known": version.read(parent).select(parent.key),
    }
    if child_batch and child_batch.size:
        key_sets["_delivered"] = child_batch.rows.select(column)
    if parent_batch:
        key_sets["_arriving"] = parent_batch.rows.select(parent.key)
    if parent_batch and parent_batch.live_keys is not None:
        key_sets["_live"] = parent_batch.live_keys.select(parent.key)

    bitmasks = {name: 1 << position for position, name in enumerate(key_sets)}
    flags = {"_delivered": "false", "_arriving": "false", "_live": "true"}
    flags |= {name: f"(_lists & {mask}) > 0" for name, mask in bitmasks.items()}
    flagged_keys = (
        union_all(
            key_sets[name].toDF(column).withColumn("_lists", F.lit(bitmasks[name]))
            for name in bitmasks
        )
        .groupBy(column)
        .agg(F.bit_or("_lists").alias("_lists"))
        .selectExpr(column, *(f"{flag} AS {name}" for name, flag in flags.items()))
    )
    is_unmatched = f"{column} IS NOT NULL AND NOT (_arriving OR _known AND _live)"
    values, counts = write_measured(
        flagged_keys,
        lambda rows: materialize(rows.where(is_unmatched)),
        stored=F.expr(f"count_if(_stored AND {is_unmatched})"),
        delivered=F.expr(f"count_if(_delivered AND {is_unmatched})"),
        parents_leaving=F.expr(f"count_if(_known AND ({column} IS NULL OR NOT _live))"),
    )
    return UnmatchedForeignKeys(table, field, values, **counts)


def _find_retained_references(
    version: Version, table: Table, batch: StagedBatch | None, values: DataFrame
) -> DataFrame:
    """Return the foreign key ``values`` used by stored rows that the batch won't delete or overwrite."""
    [column], key = values.columns, table.key
    overwrites = batch and _overwrites_existing(batch)
    if (
        table.partition
        and ForeignKeyIndex(table, column).is_exact(version)
        and not overwrites
    ):
        return values
    retained_rows = _semi_join_values(version.read(table), values, key)
    if batch and batch.live_keys is not None:
        retained_rows = join_without_broadcast(
            retained_rows, batch.live_keys.select(key), key, "left_semi"
        )
    if overwrites:
        retained_rows = join_without_broadcast(
            retained_rows, batch.rows.select(key), key, "left_anti"
        )
    return retained_rows.select(column).distinct()


def _semi_join_values(rows: DataFrame, values: DataFrame, salt_by: str) -> DataFrame:
    [column] = values.columns
    return salted_lookup_join(
        rows,
        values,
        column,
        lambda: find_hot_keys(rows, [column])[column],
        salt_by,
        "left_semi",
    )


def _overwrites_existing(batch: StagedBatch) -> bool:
    return batch.table.is_dimension or batch.feed.update_existing


def _orphan_violations(
    rows: DataFrame, table: Table, column: str, parent_keys: DataFrame
) -> DataFrame:
    checked_rows = with_foreign_key_faults(
        _with_empty_faults(rows), column, parent_keys
    )
    return _to_violation_rows(explode_faults(checked_rows), table)


def _with_empty_faults(rows: DataFrame) -> DataFrame:
    return rows.withColumn("faults", F.lit(""))


def _to_violation_rows(
    rows: DataFrame,
    table: Table,
    check_name: str | None = None,
    column_name: str | None = None,
) -> DataFrame:
    literals = {
        "table_name": table.name,
        "check_name": check_name,
        "column_name": column_name,
    }
    input_columns = rows.columns

    def column_expr(name: str) -> str:
        if literals.get(name):
            return f"'{literals[name]}'"
        return name if name in input_columns else "NULL"

    fields = VIOLATIONS.fields
    return rows.selectExpr(
        *(f"CAST({column_expr(f.name)} AS {f.type}) AS {f.name}" for f in fields)
    )
