"""Decode Excel workbooks in parallel and map their cells to columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardwarden.operators.sizes import repartition_for_decoding
from cardwarden.sources import xlsx

# Serialize the decoder by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_sheets(
    files: DataFrame, sheet: Column, timed: Collection[int | str] = ()
) -> DataFrame:
    """Read the named sheet of each file into rows with ``cells`` and ``headers`` arrays.

    Row 1 is always returned; other rows are skipped if empty. A failed file yields a single row,
    numbered 0, with the defect 'unreadable' or 'no_sheet', and does not affect other files.
    Date cells are truncated to the day, except in the ``timed`` columns (1-based numbers or
    headers), which keep the time to the nearest millisecond.

    Decoding costs far more than shuffling the compressed bytes, so files are repartitioned first.
    """
    inputs = files.select("file_path", "file_date", sheet.alias("sheet"), "file_bytes")
    schema = from_arrow_schema(xlsx.ROW_SCHEMA)
    decode = partial(xlsx.decode_files, timed=timed)
    return repartition_for_decoding(inputs, "file_path").mapInArrow(decode, schema)


def explode_sheet_cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-empty cell below the header, plus one per failed file."""
    cells = rows.where("row_no > 1 OR defect IS NOT NULL").selectExpr(
        "*", "posexplode_outer(cells) AS (position, cell_text)"
    )
    return cells.where("cell_text IS NOT NULL OR defect IS NOT NULL").selectExpr(
        "file_path",
        "row_no",
        "coalesce(position + 1, 0) AS column_no",
        "get(headers, position) AS header",
        "cell_text",
        "coalesce(defect, 'ok') AS status",
    )


def records_by_position(
    files: DataFrame,
    sheet: str,
    columns: Sequence[str],
    timestamps: Collection[str] = (),
) -> DataFrame:
    """Read a sheet into records, mapping cells to ``columns`` by position and ignoring headers."""
    values = [
        F.get("cells", position).alias(name) for position, name in enumerate(columns)
    ]
    timestamp_positions = [
        position for position, name in enumerate(columns, start=1) if name in timestamps
    ]
    return _select_records(
        read_sheets(files, F.lit(sheet), timestamp_positions), values
    )


def records_by_header(
    files: DataFrame,
    sheet: str,
    headers: Mapping[str, str],
    timestamps: Collection[str] = (),
) -> DataFrame:
    """Read a sheet into records, mapping cells to columns by ``headers`` regardless of order.

    A sheet that is missing any of the headers yields one record with the defect 'no_header'.
    """
    positions = {
        name: F.array_position("headers", header).cast("int")
        for name, header in headers.items()
    }
    is_missing_header = F.array_contains(F.array(*positions.values()), 0)
    timestamp_headers = [
        header for name, header in headers.items() if name in timestamps
    ]
    rows = (
        read_sheets(files, F.lit(sheet), timestamp_headers)
        .withColumn(
            "defect", F.coalesce("defect", F.when(is_missing_header, "no_header"))
        )
        .where("defect IS NULL OR row_no <= 1")
    )
    return _select_records(
        rows, [F.get("cells", pos - 1).alias(name) for name, pos in positions.items()]
    )


def _select_records(rows: DataFrame, values: Sequence[Column]) -> DataFrame:
    raw_text = F.to_json("cells").alias("raw_text")
    records = rows.where("row_no > 1 OR defect IS NOT NULL")
    return records.select(
        "file_date", "file_path", "row_no", raw_text, "defect", *values
    )
