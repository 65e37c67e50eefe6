"""Detect amount probing: retrying a card with decreasing amounts until one is approved."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame

from cardwarden.bank import CARD_TIMELINE
from cardwarden.functions.measures import is_approved, is_declined
from cardwarden.functions.times import MINUTE
from cardwarden.operators.timeline import filter_events_near_anchors, with_predecessors


def detect_amount_probing(
    transactions_df: DataFrame, num_declines: int = 3, limit: timedelta = 20 * MINUTE
) -> DataFrame:
    """Return approvals that directly follow ``num_declines`` declined attempts on the same card.

    Amounts must be strictly decreasing, and the first attempt must be at most ``limit`` before
    the approval. In a longer sequence, only the last ``num_declines`` declines are evaluated.

    Bursts of declines are rare, so they are first detected using only the declined rows. Only
    the transactions near those bursts then need to be sorted.
    """
    declined_df = transactions_df.where(is_declined())
    if num_declines > 1:
        declined_df = with_predecessors(
            declined_df, CARD_TIMELINE, [], num_declines - 1, limit
        )
    candidates_df = filter_events_near_anchors(
        transactions_df, declined_df, CARD_TIMELINE, limit
    )
    attempts_df = candidates_df.withColumn("declined", is_declined())
    lag_cols = ["declined", "amt", "trans_date"]
    lagged_df = with_predecessors(
        attempts_df, CARD_TIMELINE, lag_cols, num_declines, limit
    )
    previous_attempts = [f"previous[{i}]" for i in range(num_declines)]
    amounts = ["amt", *(f"{attempt}.amt" for attempt in previous_attempts)]
    conditions = [
        *(f"{attempt}.declined" for attempt in previous_attempts),
        *(f"{later} < {earlier}" for later, earlier in pairwise(amounts)),
    ]
    return (
        lagged_df.where(is_approved())
        .where(" AND ".join(conditions))
        .selectExpr(
            "trans_id",
            "card_num",
            "trans_date AS event_dt",
            "amt",
            f"{previous_attempts[-1]}.trans_date AS first_dt",
            f"{previous_attempts[-1]}.amt AS first_amt",
        )
    )
