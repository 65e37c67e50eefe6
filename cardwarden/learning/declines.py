"""Predicting which transactions get declined."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.bank import BankTables
from cardwarden.functions.measures import is_declined, is_night, log_amount
from cardwarden.functions.times import day_of
from cardwarden.learning.logistic import fit_logistic_regression
from cardwarden.storage.scratch import materialize

_FOLDS = 4
# Smoothing prior: a card's or terminal's own history has the same weight as the global rate
# once its expected number of declines at that rate reaches this value.
_PRIOR_DECLINES = 3.0
# Clip amounts above about 160,000, which are too rare for the model to tell apart.
_MAX_LOG_AMOUNT = 12.0


def predict_decline_risk(bank: BankTables, cutoff: date) -> DataFrame:
    """Train on transactions before ``cutoff`` and predict a decline ``probability`` for the rest.

    Features are the amount, type and time, whether the account had expired, and the card's
    and terminal's decline rates before the cutoff. Outcomes from the cutoff on are only passed
    through, as ``declined``, for evaluation.
    """
    df = bank.transactions.withColumns(
        {
            "declined": is_declined(),
            "training": day_of("trans_date") < cutoff,
            "fold": F.pmod(F.hash("trans_id"), F.lit(_FOLDS)),
        }
    )
    train_df = df.where("training")
    base_rate = train_df.agg(F.avg(F.col("declined").cast("int"))).first()[0] or 0.0
    expiry_df = bank.card_accounts().select("card_num", "valid_to")
    cards_df = _record(train_df, "card_num").join(expiry_df, "card_num", "full")
    df = bank.join_by("card_num", df, materialize(cards_df), "left")
    df = bank.join_by(
        "terminal", df, materialize(_record(train_df, "terminal")), "left"
    )
    features = {
        "size": F.least(log_amount(), F.lit(_MAX_LOG_AMOUNT)),
        "withdrawal": F.expr("oper_type = 'WITHDRAW'"),
        "deposit": F.expr("oper_type = 'DEPOSIT'"),
        "night": is_night(),
        "expired": F.expr("nvl(valid_to < CAST(trans_date AS DATE), false)"),
        "card_excess": _decline_log_ratio("card_num", base_rate),
        "terminal_excess": _decline_log_ratio("terminal", base_rate),
    }
    features_df = df.withColumns(features)
    probability = fit_logistic_regression(
        features_df.where("training"), list(features), "declined"
    )
    test_df = features_df.where("NOT training")
    return test_df.select("trans_id", "declined", probability.alias("probability"))


def _record(train_df: DataFrame, key: str) -> DataFrame:
    """Count attempts and declines per key, holding out each fold in turn and finally none."""
    fold_counts = [
        F.struct(
            F.expr(f"count_if(fold <> {held_out_fold}) AS tries"),
            F.expr(f"count_if(fold <> {held_out_fold} AND declined) AS fails"),
        )
        for held_out_fold in range(_FOLDS + 1)
    ]
    return train_df.groupBy(key).agg(F.array(*fold_counts).alias(f"{key}_record"))


def _decline_log_ratio(key: str, base_rate: float) -> Column:
    """Return a key's log ratio of observed to expected declines, out-of-fold for training rows."""
    counts = f"{key}_record[IF(training, fold, {_FOLDS})]"
    ratio = f"({counts}.fails + {_PRIOR_DECLINES}D) / ({counts}.tries * {base_rate}D + {_PRIOR_DECLINES}D)"
    return F.expr(f"nvl(ln({ratio}), 0)")
