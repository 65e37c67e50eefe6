"""Report constraint violations in pending feed files, source tables and warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import date_array
from cardwarden.operators.constraints import (
    conform_to_schema,
    has_fault,
    explode_faults,
    find_duplicate_keys,
    with_foreign_key_faults,
    with_unique_key_faults,
)
from cardwarden.operators.frames import union_all
from cardwarden.operators.joins import with_membership
from cardwarden.schema import Table
from cardwarden.storage.scratch import materialize

ReadTable = Callable[[Table], DataFrame]


def find_file_violations(
    records: DataFrame, table: Table, parent_keys: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return one row per violation, identified by file record, check and column.

    Keys must be unique per file date, across folders. ``parent_keys`` maps each foreign key
    column to its valid values. Files are parsed once; the checks then read only the keys they need.
    """
    parent_keys = parent_keys or {}
    columns = [
        "file_date",
        "file_path",
        "row_no",
        "key_value",
        "faults",
        table.key,
        *parent_keys,
    ]
    df = with_unique_key_faults(
        materialize(records.select(columns)), table.key, ["file_date"]
    )
    for column, keys in parent_keys.items():
        df = with_foreign_key_faults(df, column, keys)
    violations = explode_faults(df)
    return violations.select(
        "file_path", "row_no", "check_name", "column_name", "key_value"
    )


def find_source_violations(
    read_table: ReadTable,
    source: Table,
    normalize_key: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return one row per source row, check and column that the warehouse would reject.

    Keys are compared after applying ``normalize_key`` but reported with their original values.
    A parent row satisfies a foreign key even if it has violations of its own.
    """
    df = conform_to_schema(read_table(source), source.fields).withColumn(
        "key_value", F.col(source.key)
    )
    if normalize_key:
        df = df.withColumn(source.key, normalize_key(F.col(source.key)))
    df = with_unique_key_faults(df, source.key)
    for field in source.foreign_keys:
        parent_keys = read_table(field.parent).selectExpr(
            f"{field.parent.key} AS {field.name}"
        )
        df = with_foreign_key_faults(df, field.name, parent_keys)
    table_name = F.lit(source.name).alias("table_name")
    return explode_faults(df).select(
        table_name, "key_value", "check_name", "column_name"
    )


def audit_tables(read_table: ReadTable, tables: Sequence[Table]) -> DataFrame:
    """Return the checked and failing row counts for each stored table and check type."""
    return union_all(_audit_table(read_table, table) for table in tables)


def find_blocked_terminal_deletes(
    snapshots: DataFrame,
    days: Sequence[date],
    terminals: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Return stored terminals that are missing from a snapshot but referenced by transactions.

    Each snapshot date is evaluated independently.
    """
    usage = transactions.groupBy(F.col("terminal").alias("terminal_id")).agg(
        F.count("*").alias("transactions"), F.max("trans_date").alias("last_used")
    )
    present_days = snapshots.groupBy("terminal_id").agg(
        F.collect_set("file_date").alias("present")
    )
    all_days = date_array(days)
    missing_days = F.coalesce(F.array_except(all_days, "present"), all_days)
    return (
        usage.join(terminals, "terminal_id", "left_semi")
        .join(present_days, "terminal_id", "left")
        .select(
            F.explode(missing_days).alias("file_date"),
            "terminal_id",
            "transactions",
            "last_used",
        )
    )


def _audit_table(read_table: ReadTable, table: Table) -> DataFrame:
    """Count failing rows per check, pre-aggregating by faults and foreign keys before any join."""
    foreign_keys = table.foreign_keys
    df = conform_to_schema(read_table(table), table.fields)
    groups = df.groupBy("faults", *(field.name for field in foreign_keys)).agg(
        F.count("*").alias("n")
    )
    for field in foreign_keys:
        parent_keys = read_table(field.parent).selectExpr(
            f"{field.parent.key} AS {field.name}"
        )
        groups = with_membership(groups, parent_keys, field.name, f"has_{field.name}")

    fail_conditions = {check: has_fault(check) for check in ("not_null", "max_length")}
    if foreign_keys:
        fail_conditions["foreign_key"] = F.expr(
            " OR ".join(f"NOT has_{field.name}" for field in foreign_keys)
        )
    failures = groups.select(
        "n",
        *(
            F.when(cond, F.col("n")).alias(name)
            for name, cond in fail_conditions.items()
        ),
    )
    duplicates = find_duplicate_keys(read_table(table), [table.key]).selectExpr(
        "copies AS unique_key"
    )

    checks = ["unique_key", *fail_conditions]
    counts = failures.unionByName(duplicates, allowMissingColumns=True).selectExpr(
        "nvl(sum(n), 0) AS checked_rows",
        *(f"nvl(sum({name}), 0) AS {name}" for name in checks),
    )
    return counts.unpivot("checked_rows", checks, "check_name", "failing_rows").select(
        F.lit(table.name).alias("table_name"),
        "check_name",
        "checked_rows",
        "failing_rows",
    )
