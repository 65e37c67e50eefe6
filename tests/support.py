"""Test data builders and helpers for inspecting results and query plans.

All names, passport numbers, phone numbers and card numbers are synthetic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardwarden.bank import BankTables
from cardwarden.plans.dataset import (
    SHEET_ROWS,
    TEXT_FILES,
    TRANSACTION_LINES,
    WORKBOOK_FILES,
    Dataset,
)
from cardwarden.schema import BANK_TABLES, SOURCE_TABLES, Table, plain_fields

LANDED_TABLES = (TRANSACTION_LINES, SHEET_ROWS, WORKBOOK_FILES, TEXT_FILES)
ALL_TABLES = (*BANK_TABLES, *SOURCE_TABLES, *LANDED_TABLES)
HEADER = (
    "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"
)
DISTANT_PAST = datetime(2020, 1, 1)
FAR_FUTURE = date(2030, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def at(text: str) -> datetime:
    """Parse ``MM-DD`` with an optional time into a datetime in 2021."""
    return datetime.fromisoformat(f"2021-{text}")


def march(day: int) -> date:
    return date(2021, 3, day)


def client(
    key="c1",
    passport=None,
    valid_to=None,
    phone=None,
    created=DISTANT_PAST,
    updated=None,
):
    names = "Образцов", "Тест", "Тестович"
    passport = passport or f"P-{key}"
    phone = phone or f"+0-{key}"
    return key, *names, date(1990, 1, 1), passport, valid_to, phone, created, updated


def account(
    key="a1", client_id="c1", valid_to=FAR_FUTURE, created=DISTANT_PAST, updated=None
):
    return key, valid_to, client_id, created, updated


def card(key="k1", account_num="a1", created=DISTANT_PAST, updated=None):
    return key, account_num, created, updated


def terminal(key="A", city=None, created=DISTANT_PAST, updated=None):
    return key, "POS", city or f"City {key}", "Street 1", created, updated


def transaction(
    key, timestamp, on_card="k1", at_terminal="A", amount="10", result="SUCCESS"
):
    return key, at(timestamp), on_card, "PAYMENT", Decimal(amount), result, at_terminal


def line(key, timestamp, on_card="k1", at_terminal="A", amount="10,00") -> str:
    return f"{key};{at(timestamp)};{amount};{on_card};PAYMENT;SUCCESS;{at_terminal}"


def make_transaction_file_rows(
    day: int, *lines: str, folder: str = "inbox"
) -> list[tuple]:
    path = f"{folder}/transactions_{day:02d}032021.txt"
    return [
        (path, line_no, text) for line_no, text in enumerate([HEADER, *lines], start=1)
    ]


def make_terminal_file_rows(day: int, *terminals: tuple) -> list[tuple]:
    path = f"inbox/terminals_{day:02d}032021.xlsx"
    return [
        (path, row_no, *row[:4], None, None)
        for row_no, row in enumerate(terminals, start=2)
    ]


def make_blacklist_file_rows(day: int, *entries: tuple[str, date]) -> list[tuple]:
    path = f"inbox/passport_blacklist_{day:02d}032021.xlsx"
    numbered = enumerate(entries, start=2)
    return [
        (path, row_no, *[None] * 4, entry_date, passport)
        for row_no, (passport, entry_date) in numbered
    ]


def layout(**column_types: str) -> Table:
    return Table("test_rows", plain_fields(**column_types))


def create_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def create_bank(
    spark: SparkSession, tables: Mapping[Table, Iterable[Sequence]]
) -> BankTables:
    return BankTables(lambda table: create_df(spark, table, tables.get(table, [])))


def write_tables(folder: Path, tables: Mapping[Table, Iterable[Sequence]]) -> Path:
    """Write a full dataset as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return folder


def create_dataset(
    spark: SparkSession, folder: Path, tables: Mapping[Table, Iterable]
) -> Dataset:
    return Dataset(spark, str(write_tables(folder, tables)))


def read_stored_rows(folder: Path, table: Table) -> list[tuple]:
    return _to_tuples(pq.read_table(folder / f"{table.name}.parquet"))


def run_sql(folder: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a dataset's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    rows = _to_tuples((result.select(*columns) if columns else result).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(result: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(result, column)]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a float tolerance for summation order."""

    def split_floats(rows: Iterable[tuple]) -> list[tuple[str, list[float]]]:
        return sorted(
            (
                repr([value for value in row if not isinstance(value, float)]),
                [value for value in row if isinstance(value, float)],
            )
            for row in rows
        )

    actual, expected = split_floats(actual), split_floats(expected)
    assert Counter(key for key, _ in actual) == Counter(key for key, _ in expected)
    for (key, actual_floats), (_, expected_floats) in zip(
        actual, expected, strict=True
    ):
        assert actual_floats == expected_floats or all(
            abs(actual_value - expected_value) <= 1e-9 * abs(expected_value)
            for actual_value, expected_value in zip(
                actual_floats, expected_floats, strict=True
            )
        ), key


def get_executed_plan(result: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(result: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    result.collect()
    return sum_shuffle_records(
        result._jdf.queryExecution().executedPlan().executedPlan()
    )


@contextmanager
def recording_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the formatted plan of each query in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    previous_id = get_last_execution_id()
    yield plans
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        plans.append(
            status_store.execution(execution_id).get().physicalPlanDescription()
        )


def get_formatted_plan(result: DataFrame) -> str:
    explain = result.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(result._jdf.queryExecution(), "formatted")


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
