"""Tests for strict parsing, timezone-independent time arithmetic and dates in file names."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardwarden.functions.parsing import parse_as
from cardwarden.functions.text import exceeds_length, normalize_name
from cardwarden.functions.times import (
    HOUR,
    changed_after,
    day_of,
    expand_days,
    hour_start,
    to_micros,
    not_changed_after,
)
from cardwarden.loading.bank_feeds import TRANSACTION_FILES
from tests.support import (
    at,
    create_df,
    layout,
    march,
    collect_sorted_rows,
    collect_column,
)


def evaluate_column(spark, column, inputs, name="value", kind="string") -> dict:
    df = create_df(spark, layout(**{name: kind}), [(value,) for value in inputs])
    return dict(collect_sorted_rows(df.select(name, column.alias("result"))))


@pytest.mark.parametrize(
    ("type_name", "accepted", "rejected"),
    [
        (
            "decimal(18,2)",
            {
                "1046,40": Decimal("1046.40"),
                "318,7": Decimal("318.70"),
                "12": Decimal("12.00"),
                "-0.05": Decimal("-0.05"),
                "9999999999999999,99": Decimal("9999999999999999.99"),
            },
            [
                "1,005",
                "abc",
                "",
                " 1",
                "1\n",
                "+1",
                "1,",
                ",5",
                "1e3",
                "1 000",
                "1" * 17,
                "٥",
            ],
        ),
        (
            "timestamp_ntz",
            {
                "2021-03-02 10:00:00": at("03-02 10:00"),
                "2021-03-22 00:30:00.5": at("03-22 00:30:00.500"),
                "2020-02-29 23:59:59.999999": datetime(2020, 2, 29, 23, 59, 59, 999999),
            },
            [
                "2021-02-30 10:00:00",
                "2021-03-02 24:00:00",
                "2021-03-02 10:00:60",
                "2021-03-02T10:00:00",
                "2021-03-02 10:00",
                "2021-3-2 10:00:00",
                "2021-03-02 10:00:00.",
                "2021-03-02 10:00:00.1234567",
                "2021-03-02 10:00:00Z",
                "0000-01-01 00:00:00",
            ],
        ),
        (
            "date",
            {"2021-03-02": march(2)},
            ["2021-02-29", "2021", "02.03.2021", "2021-03-02 "],
        ),
    ],
)
def test_parse_as_accepts_only_the_exact_format(spark, type_name, accepted, rejected):
    parsed = evaluate_column(
        spark, parse_as(F.col("value"), type_name), [*accepted, *rejected, None]
    )
    assert parsed == accepted | dict.fromkeys([*rejected, None])


def test_exceeds_length_counts_code_points_and_ignores_trailing_spaces(spark):
    expected = {
        "яяя": False,
        "abc   ": False,
        "😀😀😀": False,
        " abc": True,
        "abc\t": True,
    }
    assert evaluate_column(spark, exceeds_length("value", 3), expected) == expected


def test_normalize_name_trims_spaces_and_uppercases_unicode(spark):
    expected = {" Ёлки ": "ЁЛКИ", "i\t": "I\t", None: None}
    assert evaluate_column(spark, normalize_name("value"), expected) == expected


def test_time_arithmetic_ignores_session_timezone_dst_gap(spark):
    timestamps = [
        at("03-21 23:59:59.999999"),
        at("03-22 00:30"),
        datetime.min,
        datetime.max,
    ]

    def evaluate(column):
        return evaluate_column(spark, column, timestamps, kind="timestamp_ntz")

    microsecond = timedelta(microseconds=1)
    hour_starts = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    assert evaluate(to_micros("value")) == {
        ts: (ts - datetime.min) // microsecond for ts in timestamps
    }
    assert evaluate(hour_start("value")) == hour_starts
    assert evaluate(day_of("value")) == {ts: ts.date() for ts in timestamps}


def test_watermark_filters_are_complementary(spark):
    watermark = at("03-01 23:00")
    later = at("03-01 23:00:00.000001")
    earlier = at("01-01")
    rows = [
        ("updated later", earlier, later),
        ("created later", later, None),
        ("updated at the mark", earlier, watermark),
        ("back-dated", later, earlier),
        ("unstamped", None, None),
    ]
    table = layout(case="string", create_dt="timestamp_ntz", update_dt="timestamp_ntz")
    df = create_df(spark, table, rows)
    assert collect_column(df.where(changed_after(watermark)), "case") == [
        "created later",
        "updated later",
    ]
    unchanged = collect_column(df.where(not_changed_after(watermark)), "case")
    assert unchanged == ["back-dated", "unstamped", "updated at the mark"]


def test_expand_days_clamps_to_the_supported_date_range():
    assert expand_days([march(5)], HOUR, timedelta(0)) == {march(4), march(5)}
    assert expand_days([march(5)], timedelta(0), 25 * HOUR) == {
        march(5),
        march(6),
        march(7),
    }
    assert expand_days([date.max], HOUR, HOUR) == {date(9999, 12, 30), date.max}


def test_file_date_requires_exact_name_pattern_and_valid_date(spark):
    valid_paths = ["transactions_02032021.txt", "a/b/transactions_02032021.txt"]
    invalid_paths = [
        "old_transactions_02032021.txt",
        "Transactions_02032021.txt",
        "transactions_02032021.txt.tmp",
        "transactions_02032021.txt\n",
        "transactions_02032021_txt",
        "transactions_31042021.txt",
        "transactions_2032021.txt",
        "transactions_02032021.txt/notes",
    ]
    actual = evaluate_column(
        spark,
        TRANSACTION_FILES.file_date(),
        valid_paths + invalid_paths,
        name="file_path",
    )
    assert actual == dict.fromkeys(valid_paths, march(2)) | dict.fromkeys(invalid_paths)

    files_df = create_df(
        spark,
        layout(file_path="string"),
        [(path,) for path in valid_paths + invalid_paths],
    )
    selected_df = TRANSACTION_FILES.select(files_df, march(2), march(2))
    assert collect_column(selected_df, "file_path") == sorted(valid_paths)
