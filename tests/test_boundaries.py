"""Boundary tests with hand-computed results on both sides of each job's thresholds."""

from datetime import date
from decimal import Decimal

import pytest

from cardwarden.plans import analytics, feeds, fraud
from cardwarden.plans.dataset import (
    FILE_WATERMARK,
    SHEET_ROWS,
    SOURCE_WATERMARK,
    TRANSACTION_LINES,
)
from cardwarden.schema import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    SOURCE_ACCOUNTS,
    SOURCE_CARDS,
    SOURCE_CLIENTS,
    TERMINALS,
    TRANSACTIONS,
)
from tests.support import (
    account,
    at,
    make_blacklist_file_rows,
    card,
    client,
    line,
    march,
    collect_sorted_rows,
    terminal,
    make_terminal_file_rows,
    transaction,
    make_transaction_file_rows,
    write_tables,
)

SINGLE_CLIENT_TABLES = {
    CLIENTS: [client()],
    ACCOUNTS: [account()],
    CARDS: [card("k1"), card("k2")],
    TERMINALS: [terminal(key) for key in "ABCD"],
}
JUST_AFTER_WATERMARK = at("03-01 23:00:00.000001")


def february(day: int) -> date:
    return date(2021, 2, day)


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job, tables, *columns):
        return collect_sorted_rows(
            job(spark, str(write_tables(tmp_path, SINGLE_CLIENT_TABLES | tables))),
            *columns,
        )

    return run_job


def test_fraud_case_splits_only_when_gap_exceeds_24_hours(result):
    timestamps = ["02-10 10:00", "02-11 10:00", "02-12 10:00:00.000001"]
    tables = {
        ACCOUNTS: [account(valid_to=february(9))],
        CLIENTS: [client(valid_to=february(11))],
        TRANSACTIONS: [transaction(ts, ts) for ts in ["02-09 23:59", *timestamps]],
    }
    assert result(fraud.fraud_cases, tables) == [
        ("c1", at(timestamps[0]), at(timestamps[1]), 2, 20, "account"),
        ("c1", at(timestamps[2]), at(timestamps[2]), 1, 10, "account,passport"),
    ]


def test_daily_summary_counts_each_transaction_once_in_any_rule_total(result):
    tables = {
        ACCOUNTS: [account(valid_to=february(9))],
        TRANSACTIONS: [
            transaction("1", "02-10 10:00", amount="1"),
            transaction("2", "02-10 11:00", at_terminal="B", result="REJECT"),
            transaction("3", "02-10 12:00:00.000001", amount="4"),
        ],
    }
    assert result(
        fraud.fraud_daily_summary, tables, "rule", "transactions", "approved_amount"
    ) == [
        ("account", 3, 5),
        ("any", 3, 5),
        ("multi_city", 2, 1),
    ]


def test_blacklist_entry_date_is_inclusive(result):
    tables = {
        BLACKLIST: [("P-c1", february(20)), ("P-nobody", february(1))],
        TRANSACTIONS: [
            transaction("before", "02-19 23:59:59.999999", amount="1"),
            transaction("since", "02-20", "k2", amount="2"),
            transaction("declined", "02-21", amount="4", result="REJECT"),
        ],
    }
    assert result(analytics.blacklist_exposure, tables) == [
        ("P-c1", february(20), 1, 1, 2, 2, at("02-21")),
        ("P-nobody", february(1), 0, 0, 0, 0, None),
    ]
    premature_alerts = result(
        fraud.premature_blacklist_alerts, tables, "trans_id", "days_early"
    )
    assert premature_alerts == [("before", 1)]


def test_purchase_point_lookback_is_one_to_seven_days_before_first_alert(result):
    visits = {"02-12 23:59": "A", "02-13 12:00": "B", "02-19": "C", "02-20 09:00": "D"}
    visit_rows = [
        transaction(ts, ts, at_terminal=terminal_id)
        for ts, terminal_id in visits.items()
    ]
    other_rows = [
        transaction("alert", "02-20 09:30"),
        transaction("other", "02-13 12:00", "k2", "B"),
    ]
    actual = result(
        fraud.common_purchase_points, {TRANSACTIONS: visit_rows + other_rows}
    )
    assert actual == [("B", 2, 1, 0.5), ("C", 1, 1, 1.0)]


def test_amount_probing_requires_strictly_decreasing_amounts_within_20_minutes(result):
    def make_attempts(key, approved_at, amounts=("9", "8", "7", "6")):
        timestamps = ["02-10 23:50", "02-10 23:55", "02-11 00:00", approved_at]
        attempts = enumerate(zip(timestamps, amounts, ["REJECT"] * 3 + ["SUCCESS"]))
        return [
            transaction(f"{key}{n}", ts, key, "A", *rest) for n, (ts, *rest) in attempts
        ]

    rows = make_attempts("exact", "02-11 00:10") + make_attempts(
        "slow", "02-11 00:10:00.000001"
    )
    rows += make_attempts("level", "02-11 00:05", amounts=("9", "8", "7", "7"))
    actual = result(fraud.fraud_amount_probing, {TRANSACTIONS: rows})
    assert actual == [("exact3", "exact", at("02-11 00:10"), 6, at("02-10 23:50"), 9)]


def test_late_row_restates_alerts_within_one_hour_inclusive(result):
    stored_rows = [
        transaction("hour", "02-20 09:00"),
        transaction("more", "02-20 11:00:00.000001"),
    ]
    lines = [
        line("late", "02-20 10:00", at_terminal="B"),
        line("due", "03-02", at_terminal="B"),
    ]
    tables = {
        TRANSACTIONS: [*stored_rows, transaction("eve", "03-01 23:59")],
        TRANSACTION_LINES: make_transaction_file_rows(2, *lines),
    }
    assert result(fraud.restate_reports_for_late_rows, tables) == [
        ("hour", "multi_city", february(20), False),
        ("late", "multi_city", february(20), True),
    ]


def test_expiry_date_change_adds_and_drops_alerts_by_whole_days(result):
    tables = {
        CLIENTS: [client(valid_to=february(19))],
        SOURCE_CLIENTS: [client(valid_to=february(20), updated=JUST_AFTER_WATERMARK)],
        SOURCE_ACCOUNTS: [account(valid_to=february(20), updated=JUST_AFTER_WATERMARK)],
        TRANSACTIONS: [
            transaction(str(day), f"02-{day} 23:59") for day in (19, 20, 21)
        ],
    }
    assert result(fraud.report_impact_of_source_changes, tables) == [
        ("20", "passport", february(20), "dropped"),
        ("21", "account", february(21), "added"),
    ]


def test_prior_week_window_covers_preceding_seven_days(result):
    amounts = {12: "1", 13: "2", 20: "4"}
    rows = [
        transaction(str(day), f"02-{day}", amount=amount)
        for day, amount in amounts.items()
    ]
    columns = "trans_day", "prior_week_transactions", "prior_week_amount"
    actual = result(analytics.client_daily_activity, {TRANSACTIONS: rows}, *columns)
    assert actual == [(february(12), 0, 0), (february(13), 1, 1), (february(20), 1, 2)]


def test_rollup_subtotals_count_distinct_cards(result):
    rows = [
        transaction("1", "02-10", amount="1"),
        transaction("2", "02-10", at_terminal="B", amount="2"),
        transaction("3", "02-10", "k2", "B", result="REJECT"),
    ]
    assert result(analytics.turnover_rollup, {TRANSACTIONS: rows})[:4] == [
        (0, None, None, None, 3, 1, 3, 2),
        (1, february(10), None, None, 3, 1, 3, 2),
        (2, february(10), "City A", None, 1, 0, 1, 1),
        (2, february(10), "City B", None, 2, 1, 2, 2),
    ]


def test_expiring_documents_window_covers_today_through_day_30(result):
    expiry_dates = {
        "past": february(28),
        "today": march(1),
        "last": march(31),
        "far": date(2021, 4, 1),
    }
    tables = {
        ACCOUNTS: [
            account(key, valid_to=day)
            for key, day in (expiry_dates | {"idle": march(5)}).items()
        ],
        CARDS: [card(key, key) for key in [*expiry_dates, "idle"]],
        TRANSACTIONS: [transaction(key, "02-10", key) for key in expiry_dates],
    }
    assert result(analytics.expiring_documents, tables, "document") == [
        ("last",),
        ("today",),
    ]


def test_terminal_city_change_takes_effect_on_snapshot_date(result):
    timestamps = ["03-02 23:59:59.999999", "03-03", "03-04", "03-05"]
    snapshots = {
        3: terminal("A", "Second"),
        4: terminal("B"),
        5: terminal("A", "Third"),
    }
    tables = {
        SHEET_ROWS: [
            row
            for day in snapshots
            for row in make_terminal_file_rows(day, snapshots[day])
        ],
        TRANSACTION_LINES: make_transaction_file_rows(
            8, *(line(*args) for args in enumerate(timestamps))
        ),
    }
    assert result(feeds.terminal_city_as_of, tables, "trans_id", "terminal_city") == [
        ("0", "City A"),
        ("1", "Second"),
        ("2", "Second"),
        ("3", "Third"),
    ]


def test_update_at_watermark_is_drift_and_after_watermark_is_change(result):
    tables = {
        CLIENTS: [client(key) for key in ("at", "after", "same", "gone")],
        ACCOUNTS: [],
        CARDS: [],
        SOURCE_CLIENTS: [
            client("at", phone="+0-1", updated=SOURCE_WATERMARK),
            client("after", phone="+0-2", updated=JUST_AFTER_WATERMARK),
            client("same", updated=JUST_AFTER_WATERMARK),
            client("new", created=JUST_AFTER_WATERMARK),
            client("backdated", created=JUST_AFTER_WATERMARK, updated=SOURCE_WATERMARK),
        ],
    }
    assert [row[1:] for row in result(feeds.source_change_feed, tables)] == [
        ("after", "update", "phone"),
        ("gone", "delete", None),
        ("new", "insert", None),
        ("same", "touch", None),
    ]
    assert [row[1:] for row in result(feeds.reconcile_dimensions, tables)] == [
        ("at", "phone", "differs", "+0-1", "+0-at"),
        ("backdated", "*", "missing", None, None),
    ]


def test_rows_are_classified_late_or_early_at_midnight_boundary(result):
    lines = [
        line("late", "03-01 23:59:59.999999", amount="1"),
        line("first", "03-02", amount="2,5"),
        line("early", "03-03", amount="4"),
        line("first", "02-01", amount="8"),
        line("stored", "02-01", amount="16"),
        "torn",
    ]
    tables = {
        TRANSACTIONS: [transaction("stored", "02-01")],
        TRANSACTION_LINES: make_transaction_file_rows(2, *lines)
        + make_transaction_file_rows(3),
    }
    assert result(feeds.reconcile_transaction_files, tables) == [
        (march(2), 1, 6, 1, 3, 2, Decimal("7.5"), 1, 1, 1),
        (march(3), 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_backlog_next_watermark_stops_before_first_malformed_day(result):
    lines = {
        1: ["torn"],
        2: [line("1", "03-02")],
        4: [],
        5: ["torn"],
        7: [line("2", "03-07")],
    }
    tables = {
        SOURCE_CLIENTS: [
            client(updated=at("03-02")),
            client("x" * 11, updated=at("03-04")),
        ],
        SOURCE_CARDS: [card(updated=at("03-03 10:00"))],
        TRANSACTION_LINES: [
            row for day in lines for row in make_transaction_file_rows(day, *lines[day])
        ],
    }
    backlog = {name: rest for name, *rest in result(feeds.feed_backlog, tables)}
    assert backlog[TRANSACTIONS.name] == [
        FILE_WATERMARK,
        3,
        1,
        4,
        march(5),
        at("03-04"),
    ]
    assert backlog[CLIENTS.name] == [
        SOURCE_WATERMARK,
        2,
        1,
        2,
        march(4),
        SOURCE_WATERMARK,
    ]
    assert backlog[CARDS.name] == [SOURCE_WATERMARK, 1, 0, 1, None, at("03-03 10:00")]
    assert backlog[TERMINALS.name] == [FILE_WATERMARK, 0, 0, 0, None, FILE_WATERMARK]


def test_line_validation_uses_exact_limits_and_same_day_snapshot(result):
    march_2_lines = [
        line("i" * 11, "03-02", "k1  ", amount="-" + "9" * 16 + ".99"),
        line("i" * 12, "03-02"),
        line("cents", "03-02", amount="1,005"),
        line("twice", "03-02", at_terminal="B"),
        line("twice", "03-02", "K1"),
    ]
    tables = {
        SOURCE_CARDS: [card("k1 ")],
        SHEET_ROWS: make_terminal_file_rows(2, terminal("A"))
        + make_terminal_file_rows(3, terminal("B")),
        TRANSACTION_LINES: [
            *make_transaction_file_rows(2, *march_2_lines),
            *make_transaction_file_rows(3, line("twice", "03-03", at_terminal="B")),
        ],
    }
    columns = "line_no", "check_name", "column_name"
    assert result(feeds.validate_transaction_files, tables, *columns) == [
        (3, "max_length", "trans_id"),
        (4, "type", "amt"),
        (5, "foreign_key", "terminal"),
        (5, "unique_key", "trans_id"),
        (6, "foreign_key", "card_num"),
        (6, "unique_key", "trans_id"),
    ]


def test_max_length_counts_characters_and_ignores_trailing_spaces(result):
    terminals = terminal("A", "я" * 25 + "  "), terminal("B", "я" * 26)
    tables = {
        SHEET_ROWS: make_terminal_file_rows(2, *terminals)
        + make_blacklist_file_rows(2, ("P-1", None))
    }
    assert result(
        feeds.validate_sheet_rows, tables, "key_value", "check_name", "column_name"
    ) == [
        ("B", "max_length", "terminal_city"),
        ("P-1", "not_null", "entry_date"),
    ]


def test_delete_is_blocked_only_when_snapshot_omits_referenced_terminal(result):
    tables = {
        TRANSACTIONS: [transaction("1", "02-10"), transaction("2", "02-11")],
        SHEET_ROWS: make_terminal_file_rows(2, terminal("B"))
        + make_terminal_file_rows(3, terminal("A")),
    }
    assert result(feeds.check_blocked_deletes, tables) == [
        (march(2), "A", 2, at("02-11"))
    ]
