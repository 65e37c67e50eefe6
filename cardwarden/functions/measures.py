"""Predicates and aggregate expressions shared by the transaction reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwarden.schema import TOTAL_TYPE


def is_approved() -> Column:
    return F.expr("oper_result = 'SUCCESS'")


def is_declined() -> Column:
    return F.expr("oper_result = 'REJECT'")


def is_night() -> Column:
    return F.expr("hour(trans_date) < 6")


def log_amount() -> Column:
    """Return ``log1p`` of the absolute amount, which limits the influence of outliers."""
    return F.expr("log1p(abs(CAST(amt AS DOUBLE)))")


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or zero if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def volume_aggregates() -> list[Column]:
    """Return aggregates for the transaction count, declined count and approved amount."""
    return [
        F.count("*").alias("transactions"),
        F.count_if(is_declined()).alias("declined"),
        total(F.when(is_approved(), F.col("amt"))).alias("approved_amount"),
    ]


def volume_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up rows pre-aggregated with ``volume_aggregates``."""
    return [
        F.sum("transactions").alias("transactions"),
        F.sum("declined").alias("declined"),
        total("approved_amount").alias("approved_amount"),
    ]
