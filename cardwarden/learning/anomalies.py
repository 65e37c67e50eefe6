"""Anomaly scoring of transactions against each client's own history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.bank import BankTables
from cardwarden.functions.measures import log_amount
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sizes import materialize_if_large
from cardwarden.storage.scratch import write_measured

_PARTS_OF_DAY = 8
# Prior weight: the global mean dominates until a client has about this many other transactions.
_PRIOR_TRANSACTIONS = 5
# Variance floor; prevents infinite scores for a client who otherwise always pays the same amount.
_MIN_VARIANCE = 0.01
_CELL_KEY = ["client_id", "terminal_city", "part"]


def score_transaction_anomalies(bank: BankTables) -> DataFrame:
    """Compute each transaction's amount, time and location surprisal, and their sum as ``score``.

    Surprisal is the negative log-likelihood under a profile fitted to the client's other
    transactions: a heavy-tailed distribution of log amounts, and frequencies of time-of-day
    buckets and cities. Profiles are leave-one-out, so an outlier can't mask itself.
    """
    transactions_df = materialize_if_large(bank.placed_transactions("trans_id", "amt"))
    time_bucket = F.expr(f"int(hour(trans_date) * {_PARTS_OF_DAY} DIV 24)")
    features_df = transactions_df.withColumns(
        {"size": log_amount(), "part": time_bucket}
    )
    cell_stats_df = features_df.groupBy(_CELL_KEY).agg(
        F.count("*").alias("n"),
        F.sum("size").alias("sizes"),
        F.expr("sum(size * size) AS squares"),
    )
    cell_stats_df, priors = write_measured(
        cell_stats_df,
        size=_overall_mean("sizes"),
        square=_overall_mean("squares"),
        parts=F.array(
            *(_overall_mean(f"IF(part = {n}, n, 0)") for n in range(_PARTS_OF_DAY))
        ),
    )

    mean = _smoothed_mean("client_sizes - size", priors["size"])
    variance = (
        _smoothed_mean("client_squares - size * size", priors["square"]) - mean * mean
    )
    z_squared = (F.col("size") - mean) ** 2 / F.greatest(variance, F.lit(_MIN_VARIANCE))
    bucket_prior = F.lit(list(priors["parts"]))[F.col("part")]
    surprisals = {
        # Student's t-distribution with four degrees of freedom, relative to its mode.
        "amount_surprise": 2.5 * F.log1p(z_squared / 4),
        "time_surprise": -F.log(_smoothed_mean("part_n - 1", bucket_prior)),
        "place_surprise": F.expr("ln(client_n / (city_n - 0.5D))"),
    }
    return (
        lookup_join(features_df, _with_client_totals(cell_stats_df), _CELL_KEY)
        .withColumns(surprisals)
        .select(
            "trans_id", "client_id", "trans_date", "amt", "terminal_city", *surprisals
        )
        .withColumn("score", F.expr(" + ".join(surprisals)))
    )


def _overall_mean(cell_total: str) -> Column:
    return F.expr(f"nvl(try_divide(sum({cell_total}), sum(n)), 0)")


def _smoothed_mean(leave_one_out_sum: str, prior_mean: Column | float) -> Column:
    """Return the client's leave-one-out mean, shrunk towards the global mean."""
    weight = _PRIOR_TRANSACTIONS
    return (F.expr(leave_one_out_sum) + weight * prior_mean) / (
        F.col("client_n") - 1 + weight
    )


def _with_client_totals(cell_stats_df: DataFrame) -> DataFrame:
    """Add client totals to each cell. A client has at most one cell per city and time bucket."""

    def window_sum(column: str, *keys: str) -> Column:
        return F.sum(column).over(Window.partitionBy("client_id", *keys))

    return (
        cell_stats_df.withColumns(
            {f"client_{name}": window_sum(name) for name in ("n", "sizes", "squares")}
        )
        .withColumn("city_n", window_sum("n", "terminal_city"))
        .withColumn("part_n", window_sum("n", "part"))
    )
