"""Tests for edge cases of the three fraud rules and for writing the fraud report."""

from dataclasses import replace

import pytest

from cardwarden.fraud.report import rebuild_report, report_rows, write_report
from cardwarden.fraud.rules import ACCOUNT, MULTI_CITY, PASSPORT, alerts
from cardwarden.functions.times import MINUTE
from cardwarden.schema import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    FRAUD_REPORT,
    TERMINALS,
    TRANSACTIONS,
)
from tests.support import (
    account,
    at,
    card,
    client,
    create_dataset,
    create_df,
    march,
    collect_sorted_rows,
    create_bank,
    terminal,
    transaction,
    collect_column,
)

DAY = march(2)

# Case name -> (transactions as "day time terminal", indices expected in the 2 March report).
MULTI_CITY_CASES = {
    "inclusive bound": (["02 10:00 A", "02 11:00 B"], [0, 1]),
    "a microsecond over": (["02 10:00 A", "02 11:00:00.000001 B"], []),
    "equal times": (["02 10:00 A", "02 10:00 B"], [0, 1]),
    "one city": (["02 10:00 A", "02 10:10 A"], []),
    "no chaining backwards": (["02 10:00 A", "02 10:50 A", "02 11:40 B"], [1, 2]),
    "no chaining forwards": (["02 10:00 A", "02 10:30 B", "02 11:20 B"], [0, 1]),
    "three cities": (["02 10:00 A", "02 10:10 B", "02 10:20 C"], [0, 1, 2]),
    "opening midnight": (["01 23:00 A", "02 00:00 B"], [1]),
    "closing midnight": (["02 23:40 A", "03 00:10 B"], []),
    "unknown terminal": (["02 10:00 A", "02 10:10 ?"], []),
}


@pytest.fixture(scope="module")
def travellers(spark):
    """Create bank tables with one client per case, alternating between two cards on separate accounts."""
    cards = [(f"{case} {n}", case) for case in MULTI_CITY_CASES for n in range(2)]
    transactions = [
        transaction(f"{case} {n}", f"03-{event[:-2]}", f"{case} {n % 2}", event[-1])
        for case, (events, _) in MULTI_CITY_CASES.items()
        for n, event in enumerate(events)
    ]
    tables = {
        CLIENTS: [client(case) for case in MULTI_CITY_CASES],
        ACCOUNTS: [account(key, client_id) for key, client_id in cards],
        CARDS: [card(key, key) for key, _ in cards],
        TERMINALS: [terminal(key) for key in "ABC"],
        TRANSACTIONS: transactions,
    }
    return create_bank(spark, tables)


@pytest.mark.parametrize("day", [DAY, None], ids=["one day", "all days"])
def test_flags_multiple_cities_within_an_hour(travellers, day):
    alerts_df = alerts(travellers, ["trans_id"], day=day).where(
        f"report_dt = DATE '{DAY}'"
    )
    expected = [
        f"{case} {n}"
        for case, (_, flagged) in MULTI_CITY_CASES.items()
        for n in flagged
    ]
    assert collect_column(alerts_df, "trans_id") == sorted(expected)


def test_report_uses_custom_limit_and_label_and_keeps_duplicates(travellers):
    rule = replace(MULTI_CITY, label="Two places at once", travel_limit=5 * MINUTE)
    client_fields = "P-equal times", "Образцов Тест Тестович", "+0-equal times"
    expected = (
        at("03-02 10:00"),
        *client_fields,
        "Two places at once",
        DAY,
        "multi_city",
    )
    assert collect_sorted_rows(report_rows(travellers, [rule], DAY)) == [
        expected,
        expected,
    ]


def test_passport_and_account_rules(spark):
    passport_expiry = {
        "no end date": None,
        "last day": DAY,
        "expired": march(1),
        "listed later": None,
        "expired, listed": march(1),
        "account's last day": None,
        "account ended": None,
        "both ended": march(1),
    }
    account_expiry = {
        "account's last day": DAY,
        "account ended": march(1),
        "both ended": march(1),
    }
    accounts = [
        account(key, key, account_expiry.get(key, march(9))) for key in passport_expiry
    ]
    tables = {
        CLIENTS: [
            client(key, valid_to=expiry_date)
            for key, expiry_date in passport_expiry.items()
        ],
        ACCOUNTS: [
            *accounts,
            account("spare", "last day", march(1)),
            account("x", "?", march(1)),
        ],
        CARDS: [card(key, key) for key in [*passport_expiry, "x"]],
        BLACKLIST: [("P-listed later", march(7)), ("P-expired, listed", march(1))],
        TRANSACTIONS: [
            transaction(key, "03-02", key, result="REJECT")
            for key in [*passport_expiry, "x"]
        ],
    }
    alerts_df = alerts(create_bank(spark, tables), ["trans_id"], day=DAY)
    assert collect_sorted_rows(alerts_df, "trans_id", "rule") == [
        ("account ended", "account"),
        ("both ended", "account"),
        ("both ended", "passport"),
        ("expired", "passport"),
        ("expired, listed", "passport"),
        ("listed later", "passport"),
    ]


def test_rerun_overwrites_only_the_given_day_and_rules(spark, tmp_path):
    tables = {
        CLIENTS: [client(valid_to=march(1))],
        ACCOUNTS: [account(valid_to=march(1))],
        CARDS: [card()],
        TRANSACTIONS: [transaction("1", "03-02"), transaction("2", "03-03")],
    }
    draft = create_dataset(spark, tmp_path, tables).new_warehouse().draft()

    def read_report():
        return collect_sorted_rows(draft.read(FRAUD_REPORT), "report_dt", "event_type")

    all_alerts = [
        (day, rule.label) for day in (DAY, march(3)) for rule in (PASSPORT, ACCOUNT)
    ]
    rebuild_report(draft)
    write_report(draft, DAY)
    assert read_report() == all_alerts

    draft.replace(CLIENTS, create_df(spark, CLIENTS, [client()]))
    draft.replace(ACCOUNTS, create_df(spark, ACCOUNTS, [account()]))
    write_report(draft, DAY, [PASSPORT])
    assert read_report() == all_alerts[1:]
    write_report(draft, DAY)
    assert read_report() == all_alerts[2:]
    rebuild_report(draft)
    assert read_report() == []
