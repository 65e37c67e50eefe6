"""Migrate tables from an existing warehouse, such as a relational database, into this one."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from cardwarden.functions.text import card_key
from cardwarden.quality.validation import audit_tables
from cardwarden.schema import BANK_TABLES, Table
from cardwarden.session import map_concurrently
from cardwarden.storage.warehouse import Warehouse, WarehouseError


def import_tables(
    warehouse: Warehouse,
    tables: Mapping[Table, DataFrame],
    watermarks: Mapping[Table, datetime],
) -> None:
    """Overwrite the tables, and publish them with their watermarks if the result passes the audit.

    Padding is stripped from card numbers, as in every feed; otherwise the next load would
    treat every stored card as deleted.
    """
    draft = warehouse.draft()

    def copy_table(table: Table) -> None:
        rows = tables[table]
        if "card_num" in table.columns:
            rows = rows.withColumn("card_num", card_key("card_num"))
        draft.replace(table, rows)

    map_concurrently(warehouse.spark, copy_table, tables)
    if (
        failed_checks := audit_tables(draft.read, BANK_TABLES)
        .where("failing_rows > 0")
        .collect()
    ):
        messages = sorted(
            f"{row.table_name} {row.check_name}: {row.failing_rows}"
            for row in failed_checks
        )
        raise WarehouseError(
            f"nothing was imported, as rows fail checks: {', '.join(messages)}"
        )
    for table, watermark in watermarks.items():
        draft.move_mark(table, watermark)
    draft.publish()
