"""Tests for the turnover report's exact distinct card counts and size-based repartitioning."""

import re

from cardwarden.analytics.activity import turnover
from cardwarden.operators.sizes import get_shuffle_partitions, repartition_by_size
from cardwarden.schema import TERMINALS, TRANSACTIONS
from tests.support import (
    get_formatted_plan,
    march,
    collect_sorted_rows,
    create_bank,
    terminal,
    transaction,
)


def test_counts_distinct_cards_per_subtotal_without_expanding_card_rows(spark):
    transactions = [
        transaction("1", "03-01", "k1", "A"),
        transaction("2", "03-01", "k1", "A"),
        transaction("3", "03-01", "k1", "gone"),
        transaction("4", "03-02", "k1", "A"),
        transaction("5", "03-02", "k2", "A"),
        transaction("6", "03-02", None, "gone"),
    ]
    report_df = turnover(
        create_bank(spark, {TRANSACTIONS: transactions, TERMINALS: [terminal()]})
    )
    assert collect_sorted_rows(
        report_df, "level", "trans_day", "terminal_city", "transactions", "cards"
    ) == [
        (0, None, None, 6, 2),
        (1, march(1), None, 3, 1),
        (1, march(2), None, 3, 2),
        (2, march(1), None, 1, 1),
        (2, march(1), "City A", 2, 1),
        (2, march(2), None, 1, 0),
        (2, march(2), "City A", 2, 2),
        (3, march(1), None, 1, 1),
        (3, march(1), "City A", 2, 1),
        (3, march(2), None, 1, 0),
        (3, march(2), "City A", 2, 2),
    ]
    [expand_input] = re.findall(
        r"\(\d+\) Expand.*\n(Input.*)", get_formatted_plan(report_df)
    )
    assert "card_num" not in expand_input


def test_partition_count_scales_with_input_unless_size_is_unknown(spark):
    def get_partition_count(df) -> int:
        plan = get_formatted_plan(repartition_by_size(df, "id"))
        return int(re.search(r"hashpartitioning\(id#\d+L, (\d+)\)", plan)[1])

    small_df = spark.range(10)
    unknown_size_df = spark.createDataFrame(small_df.rdd, small_df.schema)
    assert get_partition_count(spark.range(10 * 2**26)) == 10 * get_partition_count(
        spark.range(2**26)
    )
    assert (
        get_partition_count(small_df)
        == get_partition_count(unknown_size_df)
        == get_shuffle_partitions(small_df)
    )
