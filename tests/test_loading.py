"""Tests for batch loads: target tables, watermarks, staging, violations and quarantine."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cardwarden.loading.bank_feeds import client_feed
from cardwarden.loading.checks import VIOLATIONS
from cardwarden.loading.cleaning import fit_client_details, repair_transaction_lines
from cardwarden.loading.migration import import_tables
from cardwarden.loading.quarantine import (
    QUARANTINE,
    load_day_with_quarantine,
    load_facts_with_quarantine,
    reload_sources,
    reprocess_quarantined_lines,
)
from cardwarden.loading.staging import staging_table
from cardwarden.loading.strict import load_day, load_feed, load_pending_days
from cardwarden.plans.dataset import (
    FILE_WATERMARK,
    WATERMARKS,
    SHEET_ROWS,
    SOURCE_WATERMARK,
    TRANSACTION_LINES,
)
from cardwarden.plans.runs import list_load_violations, repair_dimension_drift
from cardwarden.quality.validation import audit_tables
from cardwarden.schema import (
    ACCOUNTS,
    BANK_TABLES,
    BLACKLIST,
    CARDS,
    CLIENTS,
    SOURCE_ACCOUNTS,
    SOURCE_CARDS,
    SOURCE_CLIENTS,
    TERMINALS,
    TRANSACTIONS,
)
from cardwarden.storage.warehouse import Warehouse, WarehouseError
from tests.support import (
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
    transaction,
    make_transaction_file_rows,
    collect_column,
)

NOW = at("03-02 09:00")
SNAPSHOT = make_terminal_file_rows(2, terminal("A"))
LISTING = make_blacklist_file_rows(2, ("P-x", march(2)))

# On 2 March, client c2, their account and card, and terminal B are deleted from the sources.
VALID_TABLES = {
    CLIENTS: [client("c1"), client("c2")],
    ACCOUNTS: [account("a1", "c1"), account("a2", "c2")],
    CARDS: [card("k1", "a1"), card("k2", "a2")],
    TERMINALS: [terminal("A"), terminal("B")],
    TRANSACTIONS: [transaction("old", "03-01")],
    SOURCE_CLIENTS: [client("c1", phone="+0-new", updated=NOW)],
    SOURCE_ACCOUNTS: [account("a1", "c1", updated=at("03-02 11:00"))],
    SOURCE_CARDS: [card("k1 ", "a1")],
    SHEET_ROWS: SNAPSHOT + LISTING,
    TRANSACTION_LINES: make_transaction_file_rows(
        2, line("new", "03-02"), line("old", "03-02", "unknown")
    ),
}

# Maps each expected violation (table, check, column) to the table overrides that trigger it.
VIOLATION_CASES = {
    ("dim_cards", "empty_source", "*"): {SOURCE_CARDS: []},
    ("dim_cards", "null_key", "*"): {SOURCE_CARDS: [card("k1"), card(None)]},
    ("dim_cards", "unique_key", "card_num"): {
        SOURCE_CARDS: [card("k1", updated=NOW), card("k1 ", updated=NOW)]
    },
    ("dim_clients", "max_length", "phone"): {
        SOURCE_CLIENTS: [client(phone="1" * 17, updated=NOW)]
    },
    ("dim_clients", "foreign_key", "client_id"): {
        SOURCE_ACCOUNTS: VALID_TABLES[ACCOUNTS]
    },
    ("fact_passport_blacklist", "no_file", "*"): {SHEET_ROWS: SNAPSHOT},
    ("dim_terminals", "foreign_key", "terminal_id"): {
        SHEET_ROWS: make_terminal_file_rows(2, terminal("B")) + LISTING,
        TRANSACTION_LINES: make_transaction_file_rows(
            2, line("new", "03-02", at_terminal="B")
        ),
    },
    ("fact_transactions", "foreign_key", "card_num"): {
        TRANSACTION_LINES: make_transaction_file_rows(2, line("new", "03-02", "k2"))
    },
    ("fact_transactions", "type", "amt"): {
        TRANSACTION_LINES: make_transaction_file_rows(
            2, line("new", "03-02", amount="1,005")
        )
    },
}


def contents(warehouse) -> list:
    version = warehouse.current()
    return [
        (collect_sorted_rows(version.read(table)), version.mark(table))
        for table in BANK_TABLES
    ]


def test_valid_load_updates_tables_and_watermarks_and_is_idempotent(spark, tmp_path):
    data = create_dataset(spark, tmp_path, VALID_TABLES)
    warehouse = data.new_warehouse()
    expected = [
        ([client("c1", phone="+0-new", updated=NOW)], NOW),
        ([account("a1", "c1")], at("03-02 11:00")),
        ([card("k1", "a1")], SOURCE_WATERMARK),
        ([terminal("A")], at("03-02")),
        ([("P-x", march(2))], at("03-02")),
        ([transaction("new", "03-02"), transaction("old", "03-01")], at("03-02")),
    ]
    first = load_day(warehouse, data.feeds(), march(2))
    assert (first.status, contents(warehouse)) == ("loaded", expected)
    assert collect_column(warehouse.read(staging_table(TRANSACTIONS)), "trans_id") == [
        "new",
        "old",
    ]

    second = load_day(warehouse, data.feeds(), march(2))
    assert (second.status, contents(warehouse)) == ("loaded", expected)
    assert all(
        second.version.location(t) == first.version.location(t) for t in BANK_TABLES
    )
    assert warehouse.read(staging_table(TRANSACTIONS)).isEmpty()


@pytest.mark.parametrize("violation", VIOLATION_CASES, ids=" ".join)
def test_single_violation_rejects_all_six_feeds(spark, tmp_path, violation):
    data = create_dataset(spark, tmp_path, VALID_TABLES | VIOLATION_CASES[violation])
    warehouse = data.new_warehouse()
    before = warehouse.current()
    assert load_day(warehouse, data.feeds(), march(2)).refused

    after = warehouse.current()
    assert all(after.location(table) == before.location(table) for table in BANK_TABLES)
    assert after.marks == before.marks
    violations = collect_sorted_rows(
        after.read(VIOLATIONS), "table_name", "check_name", "column_name"
    )
    assert violations == [violation] * (2 if "unique_key" in violation else 1)


def test_dry_run_counts_violations(spark, tmp_path):
    lines = make_transaction_file_rows(
        2, "short", "short", line("1", "03-02"), line("1", "03-02")
    )
    data = create_dataset(
        spark, tmp_path, VALID_TABLES | {TRANSACTION_LINES: lines, SHEET_ROWS: LISTING}
    )
    assert collect_sorted_rows(list_load_violations(spark, data.folder, march(2))) == [
        ("dim_terminals", "no_file", "*", 1),
        ("fact_transactions", "field_count", "*", 2),
        ("fact_transactions", "unique_key", "trans_id", 2),
    ]


def test_rejected_load_reports_all_violations_with_line_numbers(spark, tmp_path):
    lines = [
        "1;torn",
        line("2", "03-02"),
        line("2", "03-02"),
        line("3", "03-02", "k2", "B"),
    ]
    lines += [line("4", "03-02", "k9", amount="x"), line("old", "03-02", "ignored")]
    invalid_tables = {
        TRANSACTIONS: [transaction("old", "03-01", at_terminal="B")],
        TRANSACTION_LINES: make_transaction_file_rows(2, *lines),
    }
    data = create_dataset(spark, tmp_path, VALID_TABLES | invalid_tables)
    violations = load_day(data.new_warehouse(), data.feeds(), march(2)).version.read(
        VIOLATIONS
    )
    assert collect_sorted_rows(
        violations, "row_no", "key_value", "check_name", "column_name"
    ) == [
        (None, "B", "foreign_key", "terminal_id"),
        (2, "1", "field_count", "*"),
        (3, "2", "unique_key", "trans_id"),
        (4, "2", "unique_key", "trans_id"),
        (5, "3", "foreign_key", "card_num"),
        (5, "3", "foreign_key", "terminal"),
        (6, "4", "foreign_key", "card_num"),
        (6, "4", "type", "amt"),
    ]


def test_foreign_keys_are_still_enforced_after_first_full_check(spark, tmp_path):
    def create_next_day_dataset(name, snapshot, *lines):
        sheets = make_terminal_file_rows(3, *snapshot) + make_blacklist_file_rows(
            3, ("P-x", march(3))
        )
        files = {
            SHEET_ROWS: sheets,
            TRANSACTION_LINES: make_transaction_file_rows(3, *lines),
        }
        return create_dataset(spark, tmp_path / name, VALID_TABLES | files)

    def load_and_get_violation_keys(data):
        assert load_day(warehouse, data.feeds(), march(3)).refused
        return collect_column(warehouse.read(VIOLATIONS), "key_value")

    initial_data = create_dataset(spark, tmp_path / "first", VALID_TABLES)
    warehouse = initial_data.new_warehouse()
    load_day(warehouse, initial_data.feeds(), march(2))
    unknown_card_data = create_next_day_dataset(
        "card", [terminal("A")], line("3", "03-03", "k2")
    )
    assert load_and_get_violation_keys(unknown_card_data) == ["3"]
    assert load_and_get_violation_keys(
        create_next_day_dataset("terminal", [terminal("B")])
    ) == ["A"]

    # Loading without foreign key checks inserts the orphan; the next full load reports its missing card.
    load_feed(warehouse, unknown_card_data.transaction_feed(), march(3))
    assert load_and_get_violation_keys(unknown_card_data) == ["k2"]


def test_import_audits_tables_and_supports_incremental_loads(spark, tmp_path):
    padded_tables = {
        CARDS: [card("k1 ")],
        TRANSACTIONS: [transaction("old", "03-01", "k1 ")],
    }
    data = create_dataset(spark, tmp_path / "tables", VALID_TABLES | padded_tables)
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    with pytest.raises(WarehouseError, match="fact_transactions foreign_key: 1"):
        import_tables(warehouse, {TRANSACTIONS: data.read(TRANSACTIONS)}, WATERMARKS)
    assert warehouse.current().number == 1

    import_tables(
        warehouse, {table: data.read(table) for table in BANK_TABLES}, WATERMARKS
    )
    load = load_day(warehouse, data.feeds(), march(2))
    assert (load.merges[CARDS].inserted, load.merges[CARDS].deleted) == (0, 0)
    assert collect_column(warehouse.read(TRANSACTIONS), "card_num") == ["k1", "k1"]


def test_cleaning_runs_before_validation(spark, tmp_path):
    data = create_dataset(
        spark, tmp_path, {SOURCE_CLIENTS: [client(phone="0-" * 10, updated=NOW)]}
    )
    warehouse = data.new_warehouse()
    feed = data.source_feeds()[0]
    assert load_feed(warehouse, feed).refused

    digits_only = F.translate("phone", "-", "")
    load_feed(
        warehouse, replace(feed, clean=lambda df: df.withColumn("phone", digits_only))
    )
    assert collect_column(warehouse.read(CLIENTS), "phone") == ["0" * 10]


def test_pending_days_load_until_first_rejected_day(spark, tmp_path):
    lines = [
        *make_transaction_file_rows(1, line("skipped", "03-01")),
        *make_transaction_file_rows(2, line("1", "02-20", amount="1")),
        *make_transaction_file_rows(
            3, line("1", "03-03", amount="2"), line("2", "03-03")
        ),
        *make_transaction_file_rows(5),
        *make_transaction_file_rows(6, line("3", "03-06"), folder="a"),
        *make_transaction_file_rows(6, line("3", "03-06"), folder="b"),
        *make_transaction_file_rows(7, line("4", "03-07")),
    ]
    data = create_dataset(spark, tmp_path, {TRANSACTION_LINES: lines})
    warehouse = data.new_warehouse()
    expected = [transaction("1", "02-20", amount="1"), transaction("2", "03-03")]
    for _ in range(2):
        assert load_pending_days(warehouse, data.transaction_feed()).refused
        assert contents(warehouse)[-1] == (expected, at("03-05"))
        violations = collect_sorted_rows(
            warehouse.read(VIOLATIONS), "key_value", "file_date", "file_path"
        )
        assert violations == [
            ("3", march(6), f"{folder}/transactions_06032021.txt") for folder in "ab"
        ]


def test_upsert_moves_row_across_partitions_without_rewriting_them(spark, tmp_path):
    lines = [
        *make_transaction_file_rows(2, line("moved", "03-02"), line("same", "02-27")),
        *make_transaction_file_rows(
            3, line("moved", "03-03"), line("same", "02-27"), line("a", "03-03")
        ),
    ]
    existing_rows = [
        transaction("a", "03-01"),
        transaction("b", "03-01"),
        transaction("c", "02-28"),
    ]
    data = create_dataset(
        spark, tmp_path, {TRANSACTIONS: existing_rows, TRANSACTION_LINES: lines}
    )
    warehouse = data.new_warehouse()
    feed = data.transaction_feed(update_existing=True)
    load_feed(warehouse, feed, march(2))
    merge = load_feed(warehouse, feed, march(3)).merges[TRANSACTIONS]

    assert (merge.inserted, merge.updated) == (0, 2)
    assert collect_sorted_rows(warehouse.read(TRANSACTIONS)) == [
        transaction("a", "03-03"),
        *existing_rows[1:],
        transaction("moved", "03-03"),
        transaction("same", "02-27"),
    ]
    assert warehouse.current().location(TRANSACTIONS).replaced_days == []


def test_upsert_updates_unpartitioned_fact_table(spark, tmp_path):
    tables = {BLACKLIST: [("P-x", march(1)), ("P-y", march(1))], SHEET_ROWS: LISTING}
    data = create_dataset(spark, tmp_path, tables)
    warehouse = data.new_warehouse()
    load_feed(warehouse, replace(data.blacklist_feed(), update_existing=True), march(2))
    assert collect_sorted_rows(warehouse.read(BLACKLIST)) == [
        ("P-x", march(2)),
        ("P-y", march(1)),
    ]


def test_quarantine_keeps_the_warehouse_consistent(spark, tmp_path):
    invalid_tables = {
        TRANSACTIONS: [transaction("old", "03-01", "k2", "B")],
        SOURCE_CLIENTS: [client("c1"), client("c3", phone="1" * 17, created=NOW)],
        SOURCE_ACCOUNTS: [account("a1"), account("a3", "c3", created=NOW)],
        SOURCE_CARDS: [card("k1"), card("k3", created=NOW), card("k3 ", created=NOW)],
        SHEET_ROWS: SNAPSHOT,
        TRANSACTION_LINES: make_transaction_file_rows(
            2, line("1", "03-02"), line("2", "03-02", "k3")
        ),
    }
    data = create_dataset(spark, tmp_path, VALID_TABLES | invalid_tables)
    warehouse = data.new_warehouse()
    batches = load_day_with_quarantine(warehouse, data.feeds(), march(2))

    assert collect_sorted_rows(
        warehouse.read(QUARANTINE), "key_value", "reason", "faults"
    ) == [
        ("2", "orphan", "foreign_key:card_num"),
        ("a3", "orphan", "foreign_key:client"),
        ("c3", "malformed", "max_length:phone"),
        ("k3", "repeated", "unique_key:card_num"),
        ("k3 ", "repeated", "unique_key:card_num"),
    ]
    assert [batch.merge.held for batch in batches.values()] == [1, 1, 1, 1, 0, 0]
    assert set(
        collect_column(
            audit_tables(warehouse.current().read, BANK_TABLES), "failing_rows"
        )
    ) == {0}
    watermarks = [watermark for _, watermark in contents(warehouse)]
    assert watermarks == [NOW, NOW, NOW, at("03-02"), FILE_WATERMARK, at("03-02")]


def test_invalid_lines_are_quarantined_with_raw_text_and_rerun_is_idempotent(
    spark, tmp_path
):
    orphan_line = line("1", "03-02", "unknown")
    lines = make_transaction_file_rows(
        2, "1;torn", orphan_line, line("1", "03-02")
    ) + make_transaction_file_rows(3)
    data = create_dataset(spark, tmp_path, VALID_TABLES | {TRANSACTION_LINES: lines})
    warehouse = data.new_warehouse()
    parents = {"unknown_card": ("card_num", data.transaction_parents()["card_num"])}
    for expected_outcomes in (["inserted", "malformed", "unknown_card"], []):
        outcomes_df = load_facts_with_quarantine(
            warehouse, data.transaction_feed(), parents
        )
        assert collect_column(outcomes_df, "outcome") == expected_outcomes
        assert collect_column(warehouse.read(TRANSACTIONS), "trans_id") == ["1", "old"]
        assert warehouse.current().mark(TRANSACTIONS) == at("03-03")
        quarantined = collect_sorted_rows(
            warehouse.read(QUARANTINE), "reason", "raw_text"
        )
        assert quarantined == [("malformed", "1;torn"), ("unknown_card", orphan_line)]


def test_reprocessing_releases_repaired_lines_and_preserves_raw_text_of_others(
    spark, tmp_path
):
    # This card number is made up for the test.
    card_num = "0000 1111 2222 3333"
    repairable_line = (
        f"1;02.03.2021 10:30;1 000,5;{card_num.replace(' ', '')};PAYMENT;SUCCESS;a;"
    )
    orphan_line = line("2", "03-02", "k9", amount="1 0")
    lines = [
        repairable_line,
        line("1", "03-02", at_terminal="a"),
        orphan_line,
        line("old", "03-02") + ";",
        "x",
    ]
    tables = {
        SOURCE_CARDS: [card("k1"), card(card_num)],
        TRANSACTION_LINES: make_transaction_file_rows(2, *lines)
        + make_transaction_file_rows(3),
    }
    data = create_dataset(spark, tmp_path, VALID_TABLES | tables)
    warehouse = data.new_warehouse()
    repair_feed = data.transaction_feed(clean=repair_transaction_lines)
    parents = {
        column: (column, keys) for column, keys in data.transaction_parents().items()
    }
    load_facts_with_quarantine(warehouse, data.transaction_feed(), parents)

    first_run_outcomes = [
        "inserted",
        "repeated",
        "card_num",
        "already_stored",
        "malformed",
    ]
    for expected_outcomes in (first_run_outcomes, ["card_num", "malformed"]):
        rows = collect_sorted_rows(
            reprocess_quarantined_lines(warehouse, repair_feed, parents),
            "row_no",
            "outcome",
        )
        assert [outcome for _, outcome in rows] == expected_outcomes
        expected_rows = [
            transaction("1", "03-02 10:30", card_num, amount="1000.5"),
            *VALID_TABLES[TRANSACTIONS],
        ]
        assert contents(warehouse)[-1] == (expected_rows, at("03-03"))
        quarantined = collect_sorted_rows(
            warehouse.read(QUARANTINE), "reason", "raw_text"
        )
        assert quarantined == [("card_num", orphan_line), ("malformed", "x")]


def test_full_reload_repairs_drift_without_deleting_rows(spark, tmp_path):
    client_without_timestamps = client("c4", phone="1" * 17, created=None)
    drifted_tables = {
        SOURCE_CLIENTS: [
            client("c1", phone="+0-new"),
            client("c3", phone="1" * 17),
            client_without_timestamps,
        ],
        SOURCE_ACCOUNTS: [
            account("a1", "c1"),
            account("a2", "c4"),
            account("a3", "c2"),
        ],
        SOURCE_CARDS: [card("k1", "a3"), card("k1 ", "a3"), card("k2", None)],
    }
    data = create_dataset(spark, tmp_path, VALID_TABLES | drifted_tables)
    assert collect_sorted_rows(
        repair_dimension_drift(spark, data.folder).drop("table_name")
    ) == [
        ("a1", "unchanged", False),
        ("a2", "orphan", False),
        ("a3", "inserted", False),
        ("c1", "updated", False),
        ("c3", "inserted", True),
        ("c4", "not_extracted", False),
        ("k1", "repeated", False),
        ("k1 ", "repeated", False),
        ("k2", "malformed", False),
    ]

    warehouse = data.new_warehouse()
    feeds = data.source_feeds({CLIENTS: fit_client_details})
    for expected_changes in (3, 0):
        merges = [batch.merge for batch in reload_sources(warehouse, feeds).values()]
        assert (
            sum(merge.inserted + merge.updated + merge.deleted for merge in merges)
            == expected_changes
        )
    assert collect_column(warehouse.read(CLIENTS), "phone") == [
        "+0-c2",
        "+0-new",
        "1" * 16,
    ]
    assert collect_sorted_rows(warehouse.read(CARDS)) == VALID_TABLES[CARDS]


def test_concurrent_update_during_extraction_is_not_lost(spark, tmp_path):
    early = client("early", phone="+0-1", updated=at("03-02 09:00"))
    missed = client("missed", phone="+0-2", updated=at("03-02 10:00"))
    seen = client("seen", phone="+0-3", updated=at("03-02 10:01"))

    class ChangingSource:
        """Fake source where two rows change mid-read, one after its partition has been fetched."""

        states = [[early], [early, seen]]

        def where(self, condition):
            state = self.states.pop(0) if self.states else [early, missed, seen]
            return create_df(spark, CLIENTS, state).where(condition)

    warehouse = Warehouse.create(spark, str(tmp_path), marks=WATERMARKS)
    feed = client_feed(ChangingSource())
    assert load_feed(warehouse, feed).version.mark(CLIENTS) == at("03-02 09:00")
    load_feed(warehouse, feed)
    assert collect_sorted_rows(warehouse.read(CLIENTS)) == [early, missed, seen]
