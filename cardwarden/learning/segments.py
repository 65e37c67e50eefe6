"""Behavioural segmentation of clients with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.bank import BankTables
from cardwarden.functions.measures import is_night, log_amount
from cardwarden.session import map_concurrently
from cardwarden.storage.scratch import write_measured

_FEATURES = ("cash_share", "night_share", "mean_log_amount")
# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def segment_clients(
    bank: BankTables, segments: int = 4, restarts: int = 3
) -> DataFrame:
    """Return each active client's three features and assigned ``segment``.

    Runs k-means on the standardised features with several seeds, and keeps the model
    with the lowest training cost.
    """
    aggregates = {f"{feature}_mean": F.avg(feature) for feature in _FEATURES}
    aggregates |= {f"{feature}_spread": F.stddev_pop(feature) for feature in _FEATURES}
    clients_df, metrics = write_measured(_client_features(bank), **aggregates)
    varying_features = [
        feature
        for feature in _FEATURES
        if (metrics[f"{feature}_spread"] or 0) > _MIN_STDDEV
    ]
    if not varying_features:
        return clients_df.withColumn("segment", F.lit(0))

    scaled_cols = [
        (F.col(c) - metrics[f"{c}_mean"]) / metrics[f"{c}_spread"]
        for c in varying_features
    ]
    features_df = clients_df.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment").fit(
            features_df
        )

    models = map_concurrently(features_df.sparkSession, fit, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def _client_features(bank: BankTables) -> DataFrame:
    card_totals_df = bank.transactions.groupBy("card_num").agg(
        F.count("*").alias("transactions"),
        F.expr("count_if(oper_type IN ('WITHDRAW', 'DEPOSIT')) AS cash"),
        F.count_if(is_night()).alias("night"),
        F.sum(log_amount()).alias("log_amount"),
    )
    return (
        bank.with_owner(card_totals_df)
        .groupBy("client_id")
        .agg(
            F.expr("sum(cash) / sum(transactions) AS cash_share"),
            F.expr("sum(night) / sum(transactions) AS night_share"),
            F.expr("sum(log_amount) / sum(transactions) AS mean_log_amount"),
        )
    )
