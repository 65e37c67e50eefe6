"""Tests for reading transaction files from a real directory tree."""

import csv
import io
import os
import random
from pathlib import Path

import pytest

from cardwarden.loading.bank_feeds import TRANSACTION_FILES, transaction_feed
from cardwarden.loading.quarantine import QUARANTINE, read_period
from cardwarden.plans.dataset import TEXT_FILES
from cardwarden.plans.feeds import read_quoted_text_files
from cardwarden.sources.delimited import Dialect, split_into_records
from cardwarden.sources.inbox import TextFolderInbox, scan_text
from cardwarden.storage.warehouse import Warehouse
from cardwarden.streaming.loads import (
    CONSUMED_FILES,
    build_landing_job,
    compute_landing_totals,
)
from tests.support import (
    HEADER,
    at,
    create_df,
    line,
    march,
    collect_sorted_rows,
    read_stored_rows,
    write_tables,
)


def write_text_file(path: Path, *lines: str, line_end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(text + line_end for text in lines).encode())


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    lines = ["" if number % 50 == 0 else f"строка {number}" for number in range(700)]
    write_text_file(tmp_path / "a/transactions_02032021.txt", *lines, line_end="\r\n")
    write_text_file(tmp_path / "b/transactions_03032021.txt", *lines)
    write_text_file(tmp_path / "b/transactions_04032021.txt", *lines)

    lines_df = TextFolderInbox(session, str(tmp_path)).read(
        TRANSACTION_FILES, march(2), march(3)
    )
    expected = [
        (march(day), *numbered_line)
        for day in (2, 3)
        for numbered_line in enumerate(lines, start=1)
    ]
    assert (
        collect_sorted_rows(lines_df, "file_date", "line_no", "line_text") == expected
    )


def test_files_outside_date_range_are_not_opened(spark, tmp_path):
    write_text_file(tmp_path / "transactions_02032021.txt", HEADER)
    write_text_file(tmp_path / "transactions_01032021.txt", HEADER)
    # A deliberately wrong checksum makes any attempt to read the older file fail.
    (tmp_path / ".transactions_01032021.txt.crc").write_bytes(
        b"crc\0\0\0\2\0" + bytes(4)
    )
    inbox = TextFolderInbox(spark, str(tmp_path))
    assert inbox.read(TRANSACTION_FILES, march(2), march(2)).count() == 1
    with pytest.raises(Exception, match="transactions_01032021"):
        inbox.read(TRANSACTION_FILES, march(1), march(2))


def test_read_period_quarantines_malformed_lines_and_reports_missing_days(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    valid_line = line("007", "03-02 10:00", "k1  ")
    write_text_file(
        inbox / "transactions_02032021.txt",
        line("header", "03-02"),
        valid_line,
        "",
        valid_line,
        "a;b",
    )
    write_text_file(inbox / "night shift/transactions_03032021.txt", HEADER)
    write_text_file(inbox / "transactions_05032021.txt", "", line("8", "03-05"))
    for ignored_file in ("transactions_01032021.txt", "transactions_04032021.txt.tmp"):
        write_text_file(inbox / ignored_file, HEADER, valid_line)

    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    feed = transaction_feed(TextFolderInbox(spark, str(inbox)))
    period = read_period(warehouse, feed, march(2), march(5))

    actual = collect_sorted_rows(period.records, "file_date", "trans_id", "card_num")
    assert actual == [
        (march(2), "007", "k1"),
        (march(2), "007", "k1"),
        (march(5), "8", "k1"),
    ]
    assert period.missing_days == [march(4)]
    quarantine_df = warehouse.read(QUARANTINE)
    [(path, *details)] = collect_sorted_rows(
        quarantine_df, "file_path", "row_no", "raw_text", "faults"
    )
    assert path.endswith("/inbox/transactions_02032021.txt")
    assert details == [5, "a;b", "field_count:*"]


def test_stream_ingests_each_file_exactly_once_across_restarts(spark, tmp_path):
    inbox = tmp_path / "inbox"
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))

    def run_landing_job() -> list[tuple]:
        source_df = scan_text(spark.readStream, str(inbox), TRANSACTION_FILES)
        build_landing_job(TRANSACTION_FILES, after=at("03-01")).catch_up(
            source_df, warehouse
        )
        return collect_sorted_rows(compute_landing_totals(warehouse.current()))

    write_text_file(
        inbox / "a/transactions_02032021.txt", HEADER, "x", "", "x", " ", HEADER
    )
    write_text_file(inbox / "a/transactions_01032021.txt", HEADER, "too old")
    assert run_landing_job() == [(march(2), 1, 4, 3)]

    write_text_file(inbox / "b/transactions_02032021.txt", HEADER, "x")
    os.utime(inbox / "b/transactions_02032021.txt", (0, at("03-02").timestamp()))
    write_text_file(inbox / "b/transactions_03032021.txt", HEADER)
    write_text_file(inbox / "b/transactions_31042021.txt", HEADER, "a stray")
    assert run_landing_job() == run_landing_job() == [(march(2), 2, 5, 3)]
    consumed_files = collect_sorted_rows(
        warehouse.read(CONSUMED_FILES), "file_date", "data_lines"
    )
    assert consumed_files == [(march(2), 1), (march(2), 4), (march(3), 0)]


def test_zero_byte_file_is_reported_as_unreadable_not_missing(spark, tmp_path):
    write_text_file(
        tmp_path / "a/transactions_02032021.txt", HEADER, line("1", "03-02")
    )
    write_text_file(tmp_path / "b/transactions_02032021.txt")
    write_text_file(tmp_path / "b/transactions_03032021.txt")
    feed = transaction_feed(TextFolderInbox(spark, str(tmp_path)))
    assert feed.days() == [march(2), march(3)]
    actual = collect_sorted_rows(feed.records(march(2), march(2)), "row_no", "faults")
    assert actual == [(0, "unreadable:*"), (2, "")]


def parse_with_stdlib_csv(content: bytes, dialect: Dialect) -> list[list[str]] | None:
    """Parse file content with the ``csv`` module, returning ``None`` if it is unreadable."""
    try:
        text = io.StringIO(content.decode("utf-8-sig") + "\nend", newline="")
    except UnicodeDecodeError:
        return None
    csv.field_size_limit(2**30)
    quoting = csv.QUOTE_MINIMAL if dialect.quoted else csv.QUOTE_NONE
    *records, last_record = filter(
        None, csv.reader(text, delimiter=dialect.separator, quoting=quoting)
    )
    return records if records and last_record == ["end"] else None


@pytest.mark.parametrize(
    "dialect", [Dialect(";", True), Dialect("|", True), Dialect("\t")]
)
def test_random_file_parsing_matches_stdlib_csv(spark, dialect):
    rng = random.Random(3)
    tokens = [*'""""\r\n\n\\ aя ﻿', dialect.separator, dialect.separator, "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3000)]
    contents = [
        *map(str.encode, texts),
        b"a\n\xff",
        ('"' + 'x""\n' * 50_000 + '"').encode(),
    ]
    files_df = create_df(
        spark, TEXT_FILES, [(f"{n:04}", content) for n, content in enumerate(contents)]
    )
    lines_df = split_into_records(
        files_df.selectExpr("*", "NULL AS file_date"), dialect
    )
    actual_df = lines_df.select(
        "file_path", "line_no", dialect.fields(lines_df.line_text)
    )

    expected = []
    for file_index, content in enumerate(contents):
        records = parse_with_stdlib_csv(content, dialect)
        numbered_records = enumerate(records, start=1) if records else [(0, None)]
        expected += [(f"{file_index:04}", *record) for record in numbered_records]
    assert collect_sorted_rows(actual_df) == expected


def test_assigns_status_to_each_record_and_unreadable_file(spark, tmp_path):
    contents = {
        "a": '﻿h\r\n\r\n1;"a;b";"say ""hi""";"";;"x\ny"z; 7\rshort'.encode(),
        "cut": b'h\n"open',
        "empty": b"",
        "header": b"h\n",
    }
    files = [
        (f"{name}/transactions_09032021.txt", content)
        for name, content in contents.items()
    ]
    folder = write_tables(tmp_path, {TEXT_FILES: [*files, ("stray.txt", b"")]})
    actual = collect_sorted_rows(read_quoted_text_files(spark, str(folder)))
    assert [(path.partition("/")[0], *rest) for path, *rest in actual] == [
        ("a", 2, "ok", "1", "a;b", 'say "hi"', None, None, "x\nyz", " 7"),
        ("a", 3, "field_count", *[None] * 7),
        ("cut", 0, "unreadable", *[None] * 7),
        ("empty", 0, "unreadable", *[None] * 7),
    ]


def test_sample_file_parsing_matches_stdlib_csv(spark, sample_tables):
    folder, expected = sample_tables / "sf0.01", []
    for path, content in read_stored_rows(folder, TEXT_FILES):
        if Path(path).name in (TRANSACTION_FILES.name(march(day)) for day in (9, 10)):
            records = enumerate(
                parse_with_stdlib_csv(content, Dialect(";", True)) or [], start=1
            )
            valid_records = [
                (line_no, fields)
                for line_no, fields in records
                if line_no > 1 and len(fields) == 7
            ]
            expected += [
                (path, line_no, *(text or None for text in fields))
                for line_no, fields in valid_records
            ]
    actual_df = (
        read_quoted_text_files(spark, str(folder)).where("status = 'ok'").drop("status")
    )
    assert collect_sorted_rows(actual_df) == sorted(expected) != []
