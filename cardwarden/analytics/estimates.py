"""Approximate aggregations that shuffle bounded-size, mergeable sketches instead of rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.bank import BankTables
from cardwarden.functions.times import day_of
from cardwarden.operators.frequent import find_frequent_values
from cardwarden.schema import AMOUNT_TYPE

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Gives a quantile rank error of about 0.03% of the group size.
_QUANTILE_SKETCH_SIZE = 8192

REVIEW_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_active_clients(bank: BankTables) -> DataFrame:
    """Estimate distinct clients per city for each day and the seven-day window ending on it.

    Weekly counts come from unions of the daily HLL sketches, so transactions are scanned once.
    """
    daily_sketches_df = (
        bank.placed_transactions()
        .groupBy("terminal_city", day_of("trans_date").alias("day"))
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg(F.xxhash64("client_id"), _HLL_LG_CONFIG_K).alias(
                "clients"
            ),
        )
    )
    return (
        daily_sketches_df.withColumn("age", F.expr("explode(sequence(0, 6))"))
        .groupBy("terminal_city", F.date_add("day", "age").alias("trans_day"))
        .agg(
            F.expr("max(IF(age = 0, transactions, NULL)) AS transactions"),
            F.expr(
                "max(IF(age = 0, hll_sketch_estimate(clients), NULL)) AS day_clients"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(clients)) AS week_clients"),
        )
        .where("transactions IS NOT NULL")
        .withColumn("week_clients", F.greatest("day_clients", "week_clients"))
    )


def estimate_amount_quantiles(
    bank: BankTables, quantiles: Mapping[str, float] = REVIEW_QUANTILES
) -> DataFrame:
    """Estimate transaction amount quantiles per city and operation type.

    The KLL sketch stores amounts as integer hundredths, so each estimate exactly matches an
    amount in its group.
    """
    sketch = F.expr(
        f"kll_sketch_agg_bigint(bigint(amt * 100), {_QUANTILE_SKETCH_SIZE}) AS sketch"
    )
    sketches_df = (
        bank.with_city(bank.transactions)
        .groupBy("terminal_city", "oper_type")
        .agg(F.count("*").alias("transactions"), sketch)
    )
    quantile_exprs = [
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.01 AS {AMOUNT_TYPE}) AS {name}"
        for name, rank in quantiles.items()
    ]
    return sketches_df.selectExpr(
        "terminal_city", "oper_type", "transactions", *quantile_exprs
    )


def find_heavy_hitters(bank: BankTables, min_share: float = 0.001) -> DataFrame:
    """Return the cards and terminals that account for at least ``min_share`` of all transactions."""
    frequent_df = find_frequent_values(
        bank.transactions, ["card_num", "terminal"], min_share
    )
    return frequent_df.withColumnRenamed("count", "transactions")
