"""End-to-end tests for the daily run: the CLI with real files and a database, and recovery."""

from datetime import date
from uuid import uuid4

import pytest

from cardwarden import daily
from cardwarden.cli import main
from cardwarden.daily import Milestone, parse_dates, run_days
from cardwarden.fraud.rules import MULTI_CITY, PASSPORT
from cardwarden.loading.bank_feeds import DATABASE_TABLES
from cardwarden.loading.checks import VIOLATIONS
from cardwarden.plans.dataset import (
    SHEET_ROWS,
    TEXT_FILES,
    TRANSACTION_LINES,
    WORKBOOK_FILES,
)
from cardwarden.schema import (
    BANK_TABLES,
    FRAUD_REPORT,
    SOURCE_ACCOUNTS,
    SOURCE_CARDS,
    SOURCE_CLIENTS,
    TRANSACTIONS,
)
from cardwarden.storage.warehouse import Warehouse
from tests.support import (
    HEADER,
    account,
    at,
    make_blacklist_file_rows,
    card,
    client,
    create_dataset,
    create_df,
    line,
    march,
    collect_sorted_rows,
    terminal,
    make_terminal_file_rows,
    make_transaction_file_rows,
    collect_column,
)
from tests.workbook_files import workbook

SOURCES = {
    SOURCE_CLIENTS: [client()],
    SOURCE_ACCOUNTS: [account()],
    SOURCE_CARDS: [card("k1 ")],
}
TERMINAL_ROWS = [terminal("A"), terminal("B")]
# The client is blacklisted on March 3 and transacts in two cities around midnight on March 2-3.
BLACKLISTED_PASSPORTS = {2: "P-other", 3: "P-c1"}
LINES = {2: line("1", "03-02 23:40"), 3: line("2", "03-03 00:10", at_terminal="B")}
EXPECTED_REPORT = [
    (at("03-03 00:10"), PASSPORT.label),
    (at("03-03 00:10"), MULTI_CITY.label),
]


class SimulatedCrash(Exception):
    pass


def state(warehouse) -> tuple[list, list]:
    report = collect_sorted_rows(warehouse.read(FRAUD_REPORT), "event_dt", "event_type")
    return collect_column(warehouse.read(TRANSACTIONS), "trans_id"), report


def test_parse_dates_preserves_order_and_defaults_to_today():
    assert parse_dates("20210303,20210302,20210303") == [march(3), march(2), march(3)]
    assert parse_dates() == [date.today()]


@pytest.mark.parametrize(
    "text", ["", "2021-03-02", "2021032", "20210230", "20210302,", " 20210302"]
)
def test_cli_rejects_invalid_dates(text, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "warehouse",
                "--inbox",
                "inbox",
                "--jdbc-url",
                "url",
                "--dates",
                text,
            ]
        )
    assert "YYYYMMDD" in capsys.readouterr().err


def test_cli_runs_end_to_end_from_jdbc_source_and_inbox_files(spark, tmp_path, capsys):
    url = f"jdbc:derby:memory:source_{uuid4().hex}"
    inbox = tmp_path / "inbox"
    for table, rows in SOURCES.items():
        uppercase_df = create_df(spark, table, rows).toDF(
            *map(str.upper, table.columns)
        )
        uppercase_df.write.jdbc(f"{url};create=true", f"info.{DATABASE_TABLES[table]}")
    inbox.mkdir()
    for day in (2, 3):
        snapshot = {"terminals": [["id"], *(row[:4] for row in TERMINAL_ROWS)]}
        blacklist = {
            "blacklist": [
                ["date", "passport"],
                [march(day), BLACKLISTED_PASSPORTS[day]],
            ]
        }
        (inbox / f"terminals_0{day}032021.xlsx").write_bytes(workbook(snapshot))
        (inbox / f"passport_blacklist_0{day}032021.xlsx").write_bytes(
            workbook(blacklist)
        )
        (inbox / f"transactions_0{day}032021.txt").write_text(
            f"{HEADER}\n{LINES[day]}\n"
        )

    root = str(tmp_path / "warehouse")
    run_args = ["run", root, "--inbox", str(inbox), "--jdbc-url", url, "--dates"]
    assert main(["init", root], spark) == 0
    assert main([*run_args, "20210302,20210303"], spark) == 0
    assert main([*run_args, "20210304"], spark) == 1
    assert capsys.readouterr().out.count("no_file") == 3
    assert (
        main(["compact", root], spark)
        == main(["unused", root, "--keep", "1"], spark)
        == 0
    )
    assert f"{root}/stg_dim_clients/write=" in capsys.readouterr().out
    assert state(Warehouse(spark, root)) == (["1", "2"], EXPECTED_REPORT)

    for name in ("transactions_04032021.txt", "notes.txt"):
        (inbox / name).write_text(HEADER)
    assert main(["files", root, "--inbox", str(inbox)], spark) == 0
    statuses = [
        output_line.split()[0] for output_line in capsys.readouterr().out.splitlines()
    ]
    assert statuses == ["due", *["skipped"] * 6, "stray"]


def test_interrupted_run_resumes_from_first_incomplete_step(
    spark, tmp_path, monkeypatch
):
    files = {TRANSACTION_LINES: [], SHEET_ROWS: []}
    for day in (2, 3):
        files[TRANSACTION_LINES] += make_transaction_file_rows(day, LINES[day])
        files[SHEET_ROWS] += make_terminal_file_rows(day, *TERMINAL_ROWS)
        files[SHEET_ROWS] += make_blacklist_file_rows(
            day, (BLACKLISTED_PASSPORTS[day], march(day))
        )
    feeds = create_dataset(spark, tmp_path / "tables", SOURCES | files).feeds()
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    milestones = []

    def run_pipeline(crash_at=None):
        def listener(day, milestone):
            if (day.day, milestone) == crash_at:
                raise SimulatedCrash
            milestones.append((day.day, milestone))

        milestones.clear()
        run_days(
            Warehouse(spark, warehouse.root),
            feeds,
            [march(2), march(3)],
            "night",
            listener,
        )

    def failing_write_report(*_):
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_pipeline(crash_at=(3, Milestone.LOAD_WRITTEN))
    assert list(
        tmp_path.glob("warehouse/fact_transactions/*/trans_day=2021-03-03/*.parquet")
    )
    assert state(warehouse) == (["1"], [])
    assert warehouse.current().mark(TRANSACTIONS) == at("03-02")

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(daily, "write_report", failing_write_report)
        run_pipeline()
    assert milestones == [(3, Milestone.LOAD_WRITTEN), (3, Milestone.LOAD_PUBLISHED)]
    assert state(warehouse) == (["1", "2"], [])

    run_pipeline()
    assert milestones == [(3, Milestone.REPORT_PUBLISHED)]
    run_pipeline()
    assert milestones == []
    assert state(warehouse) == (["1", "2"], EXPECTED_REPORT)


def test_raw_file_run_loads_valid_date_and_records_violations_for_invalid_date(
    spark, tmp_path
):
    snapshot = workbook({"terminals": [["id"], *(row[:4] for row in TERMINAL_ROWS)]})
    blacklist = workbook({"blacklist": [["date", "passport"], [march(9), "P-c1"]]})
    quoted_line = line("1", "03-09 10:00").replace("PAYMENT", '"PAY;\nMENT"')
    files = {
        WORKBOOK_FILES: [
            *((f"terminals_{day}032021.xlsx", snapshot) for day in ("09", "10")),
            ("passport_blacklist_09032021.xlsx", blacklist),
            ("passport_blacklist_10032021.xlsx", blacklist[:100]),
        ],
        TEXT_FILES: [
            ("transactions_09032021.txt", f"{HEADER}\r\n{quoted_line}".encode()),
            (
                "a/transactions_10032021.txt",
                f"{HEADER}\n{line('2', '03-10', 'k9')}".encode(),
            ),
            ("b/transactions_10032021.txt", b""),
        ],
    }
    cleaned_tables = set()
    cleaning_hooks = {
        t: lambda df, t=t: cleaned_tables.add(t) or df for t in BANK_TABLES
    }
    feeds = create_dataset(spark, tmp_path / "tables", SOURCES | files).raw_feeds(
        cleaning_hooks
    )
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    for _ in range(2):
        results = run_days(warehouse, feeds, [march(9), march(10)])
        assert [result.refused for result in results] == [False, True]
        assert state(warehouse) == (["1"], [(at("03-09 10:00"), PASSPORT.label)])

    assert cleaned_tables == set(BANK_TABLES)
    assert collect_column(warehouse.read(TRANSACTIONS), "oper_type") == ["PAY;\nMENT"]
    assert collect_sorted_rows(
        warehouse.read(VIOLATIONS), "file_path", "check_name"
    ) == [
        ("a/transactions_10032021.txt", "foreign_key"),
        ("b/transactions_10032021.txt", "unreadable"),
        ("passport_blacklist_10032021.xlsx", "unreadable"),
    ]
