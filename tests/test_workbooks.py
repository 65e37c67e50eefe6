"""Tests for parsing Excel workbooks and loading terminals and blacklist entries from them."""

import io
import re
from datetime import date
from html import unescape
from zipfile import ZipFile, is_zipfile

import pytest

from cardwarden.loading.bank_feeds import (
    blacklist_workbook_feed,
    terminal_workbook_feed,
)
from cardwarden.loading.checks import VIOLATIONS
from cardwarden.loading.feeds import build_workbook_feed
from cardwarden.loading.strict import load_feed, load_pending_days
from cardwarden.plans.dataset import WORKBOOK_FILES
from cardwarden.plans.feeds import read_workbook_cells
from cardwarden.plans.loads import load_blacklist_workbooks, load_terminal_workbooks
from cardwarden.schema import BLACKLIST, TERMINALS, TRANSACTIONS
from cardwarden.sources.inbox import LandedFiles, BinaryFolderInbox
from cardwarden.storage.warehouse import Warehouse
from tests.support import (
    at,
    create_dataset,
    create_df,
    layout,
    march,
    collect_sorted_rows,
    read_stored_rows,
    terminal,
    transaction,
    collect_column,
    write_tables,
)
from tests.workbook_files import workbook

TERMINAL_FILE = "terminals_09032021.xlsx"
BLACKLIST_FILE = "passport_blacklist_09032021.xlsx"
TERMINAL_HEADERS = ("id", "type", "city", "address")


def collect_cells(spark, data_dir, files: dict[str, bytes]) -> list[tuple]:
    write_tables(data_dir, {WORKBOOK_FILES: files.items()})
    return collect_sorted_rows(read_workbook_cells(spark, str(data_dir)))


@pytest.mark.parametrize("text_as", ["shared", "inline", "rich"])
def test_cell_values_round_trip(spark, tmp_path, text_as):
    rows = [
        ["first", None, "third"],
        [' ул. "А" & <Б> ', "007", march(2)],
        [],
        ["", None, 12.5],
    ]
    content = workbook({"notes": [["x"], ["y"]], "terminals": rows}, text_as)
    assert [
        cell[1:] for cell in collect_cells(spark, tmp_path, {TERMINAL_FILE: content})
    ] == [
        (2, 1, "first", ' ул. "А" & <Б> ', "ok"),
        (2, 2, None, "007", "ok"),
        (2, 3, "third", "2021-03-02", "ok"),
        (4, 3, "third", "12.5", "ok"),
    ]


def test_parses_uncommon_cell_types_and_1904_date_system(spark, tmp_path):
    sheet_xml = """<row/><row>
        <c s="2"><v>44257.75</v></c><c s="3"><v>44257</v></c><c s="1"><v>-3</v></c>
        <c t="d"><v>2021-03-04T00:00:00</v></c><c t="str"><f>A1</f><v>computed</v></c>
        <c r="AB2" t="inlineStr"><is><t>a_x000D_b</t></is></c><c s="1"/><c s="1"><v>1</v></c>
    </row>"""
    files = {
        f"a/{TERMINAL_FILE}": workbook({"terminals": sheet_xml}),
        f"b/{TERMINAL_FILE}": workbook(
            {"terminals": sheet_xml}, settings='<workbookPr date1904="1"/>'
        ),
    }
    cells = [
        (column, text)
        for _, _, column, _, text, _ in collect_cells(spark, tmp_path, files)
    ]
    common_cells = [
        (2, "44257"),
        (3, "-3"),
        (4, "2021-03-04"),
        (5, "computed"),
        (28, "a\rb"),
    ]
    assert cells[:7] == [(1, "2021-03-02"), *common_cells, (30, "1900-01-01")]
    assert cells[7:] == [(1, "2025-03-03"), *common_cells, (30, "1904-01-02")]


def test_invalid_file_yields_one_error_row_without_affecting_other_files(
    spark, tmp_path
):
    valid_content = workbook({"terminals": [["id"], ["T1"]]})
    # These files are corrupted on purpose.
    files = {
        f"cut/{TERMINAL_FILE}": valid_content[:200],
        f"empty/{TERMINAL_FILE}": b"",
        f"misnamed/{TERMINAL_FILE}": workbook({"Terminals": [["id"], ["T1"]]}),
        f"sound/{TERMINAL_FILE}": valid_content,
        f"torn/{TERMINAL_FILE}": workbook(
            {"terminals": '<row r="2"><c><v>1</v></c></row><row>'}
        ),
        f"~${TERMINAL_FILE}": b"a stray",
    }
    assert [
        (path.split("/")[0], *rest)
        for path, *rest in collect_cells(spark, tmp_path, files)
    ] == [
        ("cut", 0, 0, None, None, "unreadable"),
        ("empty", 0, 0, None, None, "unreadable"),
        ("misnamed", 0, 0, None, None, "no_sheet"),
        ("sound", 2, 1, "id", "T1", "ok"),
        ("torn", 0, 0, None, None, "unreadable"),
    ]


def parse_cells_with_regex(content: bytes, sheet_name: str) -> list[tuple]:
    """Parse a sample workbook with regexes, as an independent reference for the XML parser."""
    if not is_zipfile(io.BytesIO(content)):
        return [(0, 0, None, None, "unreadable")]
    with ZipFile(io.BytesIO(content)) as archive:
        parts = {
            n.removeprefix("xl/"): archive.read(n).decode() for n in archive.namelist()
        }
    rel_match = re.search(
        f'name="{sheet_name}"[^>]*r:id="(.*?)"', parts["workbook.xml"]
    )
    if not rel_match:
        return [(0, 0, None, None, "no_sheet")]
    target = re.search(
        f'Id="{rel_match[1]}"[^>]*Target="(.*?)"', parts["_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("sharedStrings.xml", ""), re.S
    )
    cells = {}
    pattern = r'<c r="(.)(\d+)"([^>/]*)>(.*?)</c>'
    for letter, row, attributes, body in re.findall(pattern, parts[target], re.S):
        text = re.sub("<.*?>", "", body)
        if 't="s"' in attributes:
            text = re.sub("<.*?>", "", shared_strings[int(text)])
        elif 's="1"' in attributes:
            text = str(date.fromordinal(date(1899, 12, 30).toordinal() + int(text)))
        cells[int(row), ord(letter) - ord("A") + 1] = unescape(text)
    return [
        (row, column, cells.get((1, column)), text, "ok")
        for (row, column), text in cells.items()
        if row > 1 and text
    ]


def test_sample_workbooks_match_reference_parser(spark, sample_tables):
    data_dir, expected = sample_tables / "sf0.01", []
    for path, content in read_stored_rows(data_dir, WORKBOOK_FILES):
        if name_match := re.search(
            r"/(?:passport_)?(terminals|blacklist)_\d{8}\.xlsx$", path
        ):
            expected += [
                (path, *cell) for cell in parse_cells_with_regex(content, name_match[1])
            ]
    assert collect_sorted_rows(read_workbook_cells(spark, str(data_dir))) == sorted(
        expected
    )

    terminal_ids = sorted(
        cell[4] for cell in expected if cell[2] == 1 and TERMINAL_FILE in cell[0]
    )
    assert (
        collect_column(load_terminal_workbooks(spark, str(data_dir)), "terminal_id")
        == terminal_ids
    )


def test_combines_branch_workbooks_into_one_snapshot(spark, tmp_path):
    rows_by_branch = {
        "a": [terminal("A")[:4], [], terminal("B", "Moved")[:4]],
        "b": [terminal("N")[:4]],
    }
    tables = {
        TERMINALS: [terminal("A"), terminal("B"), terminal("closed")],
        WORKBOOK_FILES: [
            (
                f"{branch}/{TERMINAL_FILE}",
                workbook({"terminals": [TERMINAL_HEADERS, *rows]}),
            )
            for branch, rows in rows_by_branch.items()
        ],
    }
    snapshot_time = at("03-09")
    loaded_df = load_terminal_workbooks(
        spark, str(write_tables(tmp_path / "unused", tables))
    )
    assert collect_sorted_rows(loaded_df) == [
        terminal("A"),
        terminal("B", "Moved", updated=snapshot_time),
        terminal("N", created=snapshot_time, updated=snapshot_time),
    ]

    tables[TRANSACTIONS] = [transaction("1", "03-01", at_terminal="closed")]
    after_rejection_df = load_terminal_workbooks(
        spark, str(write_tables(tmp_path / "used", tables))
    )
    assert collect_sorted_rows(after_rejection_df) == tables[TERMINALS]


def test_empty_snapshot_stops_loading_pending_days(spark, tmp_path):
    snapshots = {2: [terminal("A")[:4]], 3: [], 4: [terminal("B")[:4]]}
    files = [
        (
            f"terminals_0{day}032021.xlsx",
            workbook({"terminals": [TERMINAL_HEADERS, *rows]}),
        )
        for day, rows in snapshots.items()
    ]
    dataset = create_dataset(spark, tmp_path, {WORKBOOK_FILES: files})
    warehouse = dataset.new_warehouse()
    load_pending_days(
        warehouse, terminal_workbook_feed(LandedFiles(dataset.read(WORKBOOK_FILES)))
    )
    assert collect_column(warehouse.read(TERMINALS), "terminal_id") == ["A"]
    violations = collect_sorted_rows(
        warehouse.read(VIOLATIONS), "check_name", "file_date"
    )
    assert violations == [("empty_source", march(3))]


def test_blacklist_load_maps_columns_by_header_and_keeps_existing_entries(
    spark, tmp_path
):
    sheets = {
        "a": [["date", "passport"], [march(8), "0001"], [march(8), "known"]],
        "b": [["passport", "note", "date"], ["0002", "lost", "2021-03-07"]],
        "c": [["passport", "date"]],
    }
    files = [
        (f"{b}/{BLACKLIST_FILE}", workbook({"blacklist": rows}))
        for b, rows in sheets.items()
    ]
    data_dir = write_tables(
        tmp_path, {BLACKLIST: [("known", march(1))], WORKBOOK_FILES: files}
    )
    entries = collect_sorted_rows(load_blacklist_workbooks(spark, str(data_dir)))
    assert entries == [("0001", march(8)), ("0002", march(7)), ("known", march(1))]


def test_reports_all_violations_in_blacklist_batch(spark, tmp_path):
    sheets = {
        "header": {"blacklist": [["Passport", "date"]]},
        "sheet": {"list": []},
        "date": {
            "blacklist": [["passport", "date"], ["1", "08.03.2021"], ["2", march(8)]]
        },
        "blank": {
            "blacklist": [["passport", "date"], [None, march(8)], ["2", march(8)]]
        },
    }
    files = [
        (f"{case}/{BLACKLIST_FILE}", workbook(content))
        for case, content in sheets.items()
    ]
    dataset = create_dataset(
        spark, tmp_path, {WORKBOOK_FILES: [*files, (BLACKLIST_FILE, b"")]}
    )
    warehouse = dataset.new_warehouse()
    feed = blacklist_workbook_feed(LandedFiles(dataset.read(WORKBOOK_FILES)))
    assert load_feed(warehouse, feed, march(9)).refused
    assert warehouse.read(BLACKLIST).isEmpty()
    failed_checks = collect_column(warehouse.read(VIOLATIONS), "check_name")
    duplicate_key_checks = ["unique_key"] * 2
    assert failed_checks == [
        "no_header",
        "no_sheet",
        "not_null",
        "type",
        *duplicate_key_checks,
        "unreadable",
    ]


def test_zero_byte_workbook_fails_daily_load_until_redelivered(spark, tmp_path):
    def write_to_inbox(branch: str, content: bytes) -> None:
        (tmp_path / "inbox" / branch).mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / branch / BLACKLIST_FILE).write_bytes(content)

    def build_blacklist_workbook(passport: str) -> bytes:
        return workbook({"blacklist": [["passport", "date"], [passport, march(9)]]})

    write_to_inbox("north 1", build_blacklist_workbook("0001"))
    write_to_inbox("south", b"")
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    feed = blacklist_workbook_feed(BinaryFolderInbox(spark, str(tmp_path / "inbox")))
    assert load_feed(warehouse, feed, march(9)).refused
    [(check_name, path)] = collect_sorted_rows(
        warehouse.read(VIOLATIONS), "check_name", "file_path"
    )
    assert check_name == "unreadable" and path.endswith(f"/south/{BLACKLIST_FILE}")

    write_to_inbox("south", build_blacklist_workbook("0002"))
    assert not load_feed(warehouse, feed, march(9)).refused
    assert collect_column(warehouse.read(BLACKLIST), "passport_num") == ["0001", "0002"]


@pytest.mark.parametrize(
    "columns",
    [["key", "day", "moment"], {"moment": "C", "key": "A", "day": "B"}],
    ids=["by position", "by header"],
)
def test_only_timestamp_columns_preserve_time_with_millisecond_precision(
    spark, columns
):
    def row_xml(key: int, cell: str) -> str:
        return f"<row><c><v>{key}</v></c>{cell}{cell}</row>"

    headers = "".join(f'<c t="inlineStr"><is><t>{name}</t></is></c>' for name in "ABC")
    date_serials = [44277.0208333333, 44257.5 + 0.1236 / 86_400, 44257.999999999]
    cells = [f'<c s="1"><v>{serial}</v></c>' for serial in date_serials]
    cells.append('<c t="d"><v>2021-03-02T10:20:30.5Z</v></c>')
    sheet_xml = f"<row>{headers}</row>" + "".join(
        row_xml(*indexed_cell) for indexed_cell in enumerate(cells)
    )
    files_df = create_df(
        spark, WORKBOOK_FILES, [("events_02032021.xlsx", workbook({"log": sheet_xml}))]
    )
    target_table = layout(key="string", day="date", moment="timestamp_ntz")
    records_df = build_workbook_feed(
        target_table, LandedFiles(files_df), "events", "log", columns
    ).records()
    assert collect_sorted_rows(records_df, *target_table.columns, "faults") == [
        ("0", march(22), at("03-22 00:30"), ""),
        ("1", march(2), at("03-02 12:00:00.124"), ""),
        ("2", march(2), at("03-03"), ""),
        ("3", march(2), at("03-02 10:20:30.5"), ""),
    ]
