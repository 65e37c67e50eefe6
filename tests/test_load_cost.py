"""Tests that the I/O of an incremental load scales with the batch size, not the history size."""

import re
from collections import Counter
from pathlib import Path

import pytest

from cardwarden.fraud.report import rebuild_report, write_report
from cardwarden.loading.deliveries import first_deliveries
from cardwarden.loading.strict import load_day, load_feed
from cardwarden.plans.dataset import SHEET_ROWS, TRANSACTION_LINES
from cardwarden.plans.runs import backfill_days
from cardwarden.schema import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    FRAUD_REPORT,
    SOURCE_ACCOUNTS,
    SOURCE_CARDS,
    SOURCE_CLIENTS,
    TERMINALS,
    TRANSACTIONS,
)
from cardwarden.storage.indexes import IdIndex
from cardwarden.storage.maintenance import compact
from cardwarden.storage.scratch import new_scratch_path
from cardwarden.storage.warehouse import WarehouseError, corrections_table
from tests.support import (
    account,
    at,
    make_blacklist_file_rows,
    card,
    client,
    create_dataset,
    get_executed_plan,
    get_formatted_plan,
    create_df,
    line,
    march,
    recording_plans,
    collect_sorted_rows,
    terminal,
    make_terminal_file_rows,
    transaction,
    make_transaction_file_rows,
    collect_column,
)

HISTORY = [
    transaction(f"1-{day}-{n}", f"02-{day}") for day in range(20, 28) for n in range(5)
]


def bank(
    spark, folder, daily_inputs: dict[int, tuple[str, list[str]]], history=HISTORY
):
    """Create a dataset from a mapping of day to (terminal snapshot IDs, transaction file lines)."""
    tables = {
        CLIENTS: [client()],
        ACCOUNTS: [account()],
        CARDS: [card()],
        SOURCE_CLIENTS: [client(updated=at("03-02"))],
        SOURCE_ACCOUNTS: [account()],
        SOURCE_CARDS: [card()],
        TERMINALS: [terminal(key) for key in "ABC"],
        TRANSACTIONS: history,
        SHEET_ROWS: [],
        TRANSACTION_LINES: [],
    }
    for day, (terminal_ids, lines) in daily_inputs.items():
        tables[SHEET_ROWS] += make_terminal_file_rows(day, *map(terminal, terminal_ids))
        tables[SHEET_ROWS] += make_blacklist_file_rows(day, ("P-x", march(2)))
        tables[TRANSACTION_LINES] += make_transaction_file_rows(day, *lines)
    return create_dataset(spark, folder, tables)


def find_fact_scans(plans: list[str]) -> list[str]:
    return re.findall(r"Location: .*/fact_transactions[./].*", "".join(plans))


def find_adopted_scans(plans: list[str]) -> list[str]:
    return [
        scan for scan in find_fact_scans(plans) if "/fact_transactions.parquet" in scan
    ]


def test_incremental_load_scans_at_most_the_previous_fact_partition(
    shuffling_spark, tmp_path
):
    daily_inputs = {
        2: ("ABC", [line("2", "03-02")]),
        3: ("AB", [line("3", "03-03"), line("1-20-0", "03-03"), line("2", "03-03")]),
        4: ("A", [line("4", "03-04"), line("3", "03-04"), line("1-27-4", "03-04")]),
    }
    dataset = bank(shuffling_spark, tmp_path, daily_inputs)
    warehouse = dataset.new_warehouse()

    def load_and_get_scans(day: int) -> list[str]:
        with recording_plans(shuffling_spark) as plans:
            merges = load_day(warehouse, dataset.feeds(), march(day)).merges
        assert (merges[TRANSACTIONS].inserted, merges[TERMINALS].deleted) == (
            1,
            int(day > 2),
        )
        return find_fact_scans(plans)

    assert load_and_get_scans(2)
    assert {scan.rpartition("/")[2] for scan in load_and_get_scans(3)} == {
        "trans_day=2021-03-02]"
    }
    compact(warehouse, TRANSACTIONS)
    assert load_and_get_scans(4) == []
    assert warehouse.read(TRANSACTIONS).count() == len(HISTORY) + 3


def test_id_index_is_rebuilt_when_fact_table_is_replaced(spark, tmp_path):
    dataset = bank(
        spark, tmp_path, {day: ("A", [line("1-20-0", f"03-0{day}")]) for day in (2, 3)}
    )
    warehouse = dataset.new_warehouse()
    load_feed(warehouse, dataset.transaction_feed(), march(2))
    draft = warehouse.draft()
    draft.replace(TRANSACTIONS, create_df(spark, TRANSACTIONS, HISTORY[1:2]))
    draft.publish()
    load_feed(warehouse, dataset.transaction_feed(), march(3))
    assert collect_sorted_rows(warehouse.read(TRANSACTIONS)) == [
        transaction("1-20-0", "03-03"),
        HISTORY[1],
    ]


def test_first_deliveries_does_not_shuffle_existing_ids(spark, tmp_path):
    dataset = bank(
        spark, tmp_path, {2: ("A", [line("17", "03-02"), line("new", "03-02")])}
    )
    existing_ids_df = spark.range(3_000_000).selectExpr("string(id) AS trans_id")
    new_df = first_deliveries(
        dataset.waiting_transactions(), existing_ids_df, TRANSACTIONS
    )
    assert collect_column(new_df, "trans_id") == ["new"]
    assert "hashpartitioning" not in get_executed_plan(new_df)


def test_corrections_across_partitions_write_only_the_corrected_rows(spark, tmp_path):
    corrections = [line(f"1-{day}-0", f"02-{day}", amount="1") for day in range(20, 28)]
    dataset = bank(
        spark, tmp_path, {2: ("A", corrections), 3: ("A", [line("1-20-0", "03-03")])}
    )
    warehouse = dataset.new_warehouse()
    feed = dataset.transaction_feed(update_existing=True)
    compact(warehouse, TRANSACTIONS)
    base_version = warehouse.current()
    load_feed(warehouse, feed, march(2))
    assert warehouse.current().written_after(
        TRANSACTIONS, base_version.number
    ).count() == len(corrections)

    load_feed(warehouse, feed, march(3))
    with pytest.raises(WarehouseError, match="compact"):
        warehouse.draft().replace_days(
            TRANSACTIONS, create_df(spark, TRANSACTIONS, []), [march(3)]
        )
    moved_row = transaction("1-20-0", "03-03")
    updated_rows = [
        transaction(f"1-{day}-0", f"02-{day}", amount="1") for day in range(21, 28)
    ]
    expected = sorted(
        [
            moved_row,
            *updated_rows,
            *(row for row in HISTORY if not row[0].endswith("-0")),
        ]
    )
    for partitions_written in (9, 0):
        assert collect_sorted_rows(warehouse.read(TRANSACTIONS)) == expected
        two_days_df = warehouse.read(TRANSACTIONS, [at("02-20").date(), march(3)])
        assert collect_sorted_rows(two_days_df) == [moved_row, *HISTORY[1:5]]
        assert compact(warehouse, TRANSACTIONS) == partitions_written
    assert warehouse.read(corrections_table(TRANSACTIONS)).isEmpty()


def test_terminal_can_be_deleted_after_correction_removes_last_reference(
    spark, tmp_path
):
    daily_inputs = {
        2: ("ABC", []),
        3: ("AC", [line("1", "03-01")]),
        4: ("A", []),
        5: ("C", []),
    }
    dataset = bank(
        spark, tmp_path, daily_inputs, [transaction("1", "03-01", at_terminal="B")]
    )
    warehouse = dataset.new_warehouse()
    feeds = [dataset.terminal_feed(), dataset.transaction_feed(update_existing=True)]
    refused_flags = [
        load_day(warehouse, feeds, march(day)).refused for day in daily_inputs
    ]
    assert refused_flags == [False, False, False, True]


def test_unchanged_dimension_is_not_rewritten(spark, tmp_path):
    dataset = bank(spark, tmp_path, {2: ("CAB", [])})
    warehouse = dataset.new_warehouse()
    before = warehouse.current()
    after = load_day(warehouse, dataset.feeds(), march(2)).version
    for table in (TERMINALS, CLIENTS):
        assert (after.location(table), after.mark(table)) == (
            before.location(table),
            at("03-02"),
        )
    assert not Path(warehouse.root.removeprefix("file:"), TERMINALS.name).exists()


def test_rebuild_report_scans_facts_twice_without_materializing(
    shuffling_spark, tmp_path
):
    history = [*HISTORY, transaction("far", "02-20", at_terminal="B")]
    draft = bank(shuffling_spark, tmp_path, {}, history).new_warehouse().draft()
    scratch_dir = Path(
        new_scratch_path(shuffling_spark, "any").removeprefix("file:")
    ).parent
    paths_before = set(scratch_dir.iterdir())
    with recording_plans(shuffling_spark) as plans:
        rebuild_report(draft)
    assert (
        len(find_fact_scans(plans)) == 2 and set(scratch_dir.iterdir()) == paths_before
    )
    assert draft.read(FRAUD_REPORT).count() == 6


def test_valid_load_does_not_broadcast_full_key_sets(spark, tmp_path):
    dataset = bank(
        spark, tmp_path, {day: ("AB", [line(day, f"03-0{day}")]) for day in (2, 3)}
    )
    warehouse = dataset.new_warehouse()
    with recording_plans(spark) as plans:
        assert not any(
            load_day(warehouse, dataset.feeds(), march(day)).refused for day in (2, 3)
        )
    key_scan_plans = [
        plan for plan in plans if re.search(r"Location: .*(_keys|_in_use)/", plan)
    ]
    assert key_scan_plans and not any(
        "BroadcastExchange" in plan for plan in key_scan_plans
    )


def test_recent_high_id_does_not_widen_history_scan_range(shuffling_spark, tmp_path):
    dataset = bank(
        shuffling_spark, tmp_path, {2: ("A", [line("9", "03-02")]), 3: ("A", [])}
    )
    warehouse = dataset.new_warehouse()
    index = IdIndex(TRANSACTIONS)
    for day in (2, 3):
        load_feed(warehouse, dataset.transaction_feed(), march(day))
    batch_rows = [transaction(key, "03-04") for key in ("1-20-0", "4", "5", "9")]
    batch_df = create_df(shuffling_spark, TRANSACTIONS, batch_rows)
    version = warehouse.current()
    matched_df = index.find(version, batch_df)
    assert collect_column(matched_df, "trans_id") == ["1-20-0", "9"]
    pushed_upper_bounds = re.findall(
        r"LessThanOrEqual\(trans_id,(.*?)\)", get_formatted_plan(matched_df)
    )
    assert set(pushed_upper_bounds) == {"1-20-0"}

    version.notes = {index.table.name: "9"}
    assert collect_column(index.find(version, batch_df), "trans_id") == ["1-20-0", "9"]


def test_load_without_dimension_changes_scans_keys_once_and_skips_violation_query(
    shuffling_spark, tmp_path
):
    daily_inputs = {2: ("AB", []), 3: ("AB", [line("2", "03-03"), line("3", "03-03")])}
    dataset = bank(shuffling_spark, tmp_path, daily_inputs)
    warehouse = dataset.new_warehouse()
    load_day(warehouse, dataset.feeds(), march(2))
    with recording_plans(shuffling_spark) as plans:
        assert (
            load_day(warehouse, dataset.feeds(), march(3)).merges[TRANSACTIONS].inserted
            == 2
        )
    for table in (CLIENTS, ACCOUNTS, CARDS):
        assert (
            sum(
                bool(re.search(f"Location: .*stg_{table.name}_keys/", p)) for p in plans
            )
            == 1
        )
    assert not any("load_violations" in plan for plan in plans)


def test_report_skips_adopted_files_outside_its_date_range(shuffling_spark, tmp_path):
    lines = [line("2", "03-02 23:40"), line("3", "03-03 00:10", at_terminal="B")]
    dataset = bank(shuffling_spark, tmp_path, {3: ("AB", lines)})
    warehouse = dataset.new_warehouse()
    load_feed(warehouse, dataset.transaction_feed(), march(3))
    draft = warehouse.draft()
    with recording_plans(shuffling_spark) as plans:
        write_report(draft, march(3))
    assert collect_column(draft.read(FRAUD_REPORT), "event_dt") == [at("03-03 00:10")]
    assert find_fact_scans(plans) and not find_adopted_scans(plans)


@pytest.mark.parametrize("odd", [True, False], ids=["odd history", "empty history"])
def test_pruning_adopted_files_by_date_drops_no_rows(spark, tmp_path, odd):
    duplicate_row = transaction("1", "02-20")
    future_row = transaction(None, "12-31 23:59:59.999999")
    history = (
        [
            duplicate_row,
            duplicate_row,
            future_row,
            ("undated", None, *duplicate_row[2:]),
        ]
        if odd
        else []
    )
    late_row = transaction("2", "02-20 12:00")
    new_row = transaction("3", "03-03")
    daily_inputs = {
        2: ("A", [line("2", "02-20 12:00")]),
        3: ("A", [line("3", "03-03")]),
    }
    dataset = bank(spark, tmp_path, daily_inputs, history)
    warehouse = dataset.new_warehouse()
    for day in daily_inputs:
        load_feed(warehouse, dataset.transaction_feed(), march(day))
    all_rows = [*history, late_row, new_row]
    assert Counter(collect_sorted_rows(warehouse.read(TRANSACTIONS))) == Counter(
        all_rows
    )
    for day in (at(text).date() for text in ("02-20", "02-21", "03-03", "12-31")):
        expected = [row for row in all_rows if row[1] and row[1].date() == day]
        assert Counter(
            collect_sorted_rows(warehouse.read(TRANSACTIONS, [day]))
        ) == Counter(expected)


def test_backfill_counts_history_in_one_scan_including_duplicates_and_nulls(
    spark, tmp_path
):
    history = [*HISTORY[:2], HISTORY[0], (None, None, *HISTORY[0][2:])]
    daily_inputs = {
        2: ("AB", [line("2", "03-02"), line("1-20-0", "03-02")]),
        3: ("A", [line("3", "03-03"), line("late", "02-20"), line("2", "03-03")]),
    }
    dataset = bank(spark, tmp_path, daily_inputs, history)
    summary_df = backfill_days(spark, dataset.folder, march(2), march(5))
    assert len(find_adopted_scans([get_formatted_plan(summary_df)])) == 1
    assert collect_sorted_rows(summary_df) == [
        (march(2), "loaded", 5, 1, 2, 0),
        (march(3), "loaded", 7, 1, 1, 0),
        (march(4), "refused", 7, 1, 1, 0),
        (march(5), "not_run", 7, 1, 1, 0),
    ]
    assert collect_sorted_rows(
        backfill_days(spark, dataset.folder, march(4), march(5))
    ) == [
        (march(4), "refused", 4, 0, 3, 0),
        (march(5), "not_run", 4, 0, 3, 0),
    ]


@pytest.mark.parametrize(
    ("day", "alerts"), [(1, 3), (9, 0)], ids=["odd rows", "no rows"]
)
def test_report_scans_adopted_files_once(shuffling_spark, tmp_path, day, alerts):
    duplicate_row = transaction("2", "03-01 00:00", at_terminal="B")
    history = [
        *HISTORY,
        transaction("1", "02-28 23:00"),
        duplicate_row,
        duplicate_row,
        transaction(None, "03-01 00:00", at_terminal="B"),
        transaction("no card", "03-01 00:00", on_card=None),
        transaction("no terminal", "03-01 00:00", at_terminal=None),
        ("undated", None, *duplicate_row[2:]),
    ]
    draft = bank(shuffling_spark, tmp_path, {}, history).new_warehouse().draft()
    with recording_plans(shuffling_spark) as plans:
        write_report(draft, march(day))
    assert (
        collect_column(draft.read(FRAUD_REPORT), "event_dt") == [at("03-01")] * alerts
    )
    assert len(find_adopted_scans(plans)) == 1
