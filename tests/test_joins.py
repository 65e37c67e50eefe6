"""Tests that lookup joins broadcast only tables known to be small and otherwise handle key skew."""

import pytest
from pyspark.sql import functions as F

from cardwarden.analytics.activity import listed_passport_usage
from cardwarden.bank import BankTables
from cardwarden.fraud.restatement import diff_document_alerts
from cardwarden.fraud.triage import alerts_before_listing, purchase_points
from cardwarden.operators.constraints import with_foreign_key_faults
from cardwarden.operators.joins import (
    lookup_join,
    filter_by_batch_keys,
    salted_lookup_join,
)
from cardwarden.operators.sizes import materialize_if_large
from cardwarden.schema import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
)
from cardwarden.storage.scratch import materialize
from tests.support import (
    account,
    card,
    client,
    get_executed_plan,
    get_formatted_plan,
    create_df,
    march,
    collect_sorted_rows,
    create_bank,
    terminal,
)

NUM_ROWS = 60_000


def create_session(spark, **sql_conf):
    session = spark.newSession()
    for name, value in sql_conf.items():
        session.conf.set(f"spark.sql.{name.replace('_', '.')}", value)
    return session


def create_skewed_df(spark):
    """Create a DataFrame in which a third of the rows have the key '0' and a few have a null key."""
    key_expr = (
        "string(CASE WHEN id % 3 = 0 THEN 0 WHEN id > 9 THEN id % 1000 END) AS key"
    )
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr("id", key_expr)


def table(spark):
    return spark.range(900).selectExpr("string(id) AS key", "-id AS value")


def get_max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_joined_small_tables_are_broadcast_only_within_threshold(spark):
    def get_plan(threshold: str) -> str:
        session = create_session(spark, autoBroadcastJoinThreshold=threshold)
        lookup_df = materialize(table(session)).join(
            materialize(table(session).drop("value")), "key"
        )
        return get_executed_plan(
            lookup_join(create_skewed_df(session), lookup_df, "key")
            .groupBy()
            .sum("value")
        )

    assert "hashpartitioning" not in get_plan("10m")
    assert "Broadcast" not in get_plan("1k")


def test_small_aggregate_of_large_input_is_joined_without_shuffle(spark):
    counts_df = spark.range(3_000_000).groupBy(F.expr("string(id % 5) AS key")).count()
    joined_df = lookup_join(
        create_skewed_df(spark), materialize_if_large(counts_df), "key", "left"
    )
    assert "hashpartitioning" not in get_executed_plan(joined_df.groupBy().sum("count"))


def test_large_batch_of_mostly_new_keys_does_not_shuffle_history(spark):
    session = create_session(spark, autoBroadcastJoinThreshold="20k")
    history_df = materialize(session.range(100_000))
    batch_df = materialize(
        session.range(99_998, 200_000).union(session.range(70_000, 70_001))
    )
    matched_df = filter_by_batch_keys(history_df, batch_df, "id")
    assert collect_sorted_rows(matched_df) == [(70_000,), (99_998,), (99_999,)]
    assert "BroadcastHashJoin" in get_executed_plan(matched_df)
    assert "GreaterThanOrEqual(id,70000)" in get_formatted_plan(matched_df)


def test_skew_join_applies_between_aggregations_on_the_join_key(spark):
    session = create_session(
        spark,
        autoBroadcastJoinThreshold="-1",
        shuffle_partitions="32",
        adaptive_advisoryPartitionSizeInBytes="16k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="16k",
    )
    skewed_df = create_skewed_df(session)
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key", "left")
    assert "skew=true" in get_executed_plan(joined_df.groupBy("key").sum("id", "count"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(shuffling_spark, how):
    skewed_df = create_skewed_df(shuffling_spark)
    lookup_df = table(shuffling_spark)
    salted_df = salted_lookup_join(
        skewed_df, lookup_df, "key", lambda: ["0", "950", None], "id", how
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_with_city_handles_terminal_skew_without_aqe(spark):
    session = create_session(
        spark,
        autoBroadcastJoinThreshold="-1",
        adaptive_enabled="false",
        shuffle_partitions="16",
    )
    tables = {
        TRANSACTIONS: create_skewed_df(session).selectExpr(
            "key AS terminal", "id AS trans_id"
        ),
        TERMINALS: table(session).selectExpr(
            "key AS terminal_id", "value AS terminal_city"
        ),
    }
    bank = BankTables(tables.get)
    assert get_max_partition_size(bank.with_city(bank.transactions)) < 2 * NUM_ROWS / 16


def unknown_cards(bank):
    records_df = bank.transactions.selectExpr(
        "*", "trans_id AS key_value", "'' AS faults"
    )
    return with_foreign_key_faults(
        records_df, "card_num", bank.read(CARDS).select("card_num")
    )


def alerts_after_expiry(bank):
    expired_df = create_df(
        bank.transactions.sparkSession, ACCOUNTS, [account(valid_to=march(1))]
    )
    return diff_document_alerts(bank, {ACCOUNTS: expired_df})


@pytest.mark.parametrize(
    "job",
    [
        purchase_points,
        alerts_before_listing,
        listed_passport_usage,
        alerts_after_expiry,
        unknown_cards,
    ],
)
def test_joins_on_card_num_avoid_partition_skew(shuffling_spark, monkeypatch, job):
    transactions_df = create_skewed_df(shuffling_spark).selectExpr(
        "string(id) AS trans_id",
        "TIMESTAMP_NTZ '2021-03-02' + make_dt_interval(0, 0, 0, id) AS trans_date",
        "key AS card_num",
        "decimal(1) AS amt",
        "'SUCCESS' AS oper_result",
        "string(id % 7) AS terminal",
    )
    client_tables = {
        CLIENTS: [client()],
        ACCOUNTS: [account()],
        CARDS: [card("0"), card("1")],
    }
    lookup_tables = {TERMINALS: [terminal("0")], BLACKLIST: [("P-c1", march(9))]}
    bank = create_bank(shuffling_spark, client_tables | lookup_tables).replacing(
        {TRANSACTIONS: transactions_df}
    )
    original_join = type(transactions_df).join
    join_inputs = []

    def join_spy(df, other, on, how=None):
        if "card_num" in on:
            join_inputs.append(
                df.repartition(16, *([on] if isinstance(on, str) else on))
            )
        return original_join(df, other, on, how)

    monkeypatch.setattr(type(transactions_df), "join", join_spy)
    job(bank)
    assert join_inputs and all(
        get_max_partition_size(df) < 2 * NUM_ROWS / 16 for df in join_inputs
    )
