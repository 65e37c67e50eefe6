"""Tests that models beat simple baselines on holdout data, avoid data leakage and handle edge cases."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from cardwarden.functions.times import WEEK, midnight
from cardwarden.learning.anomalies import score_transaction_anomalies
from cardwarden.plans import analytics
from cardwarden.plans.shared_sql import ALERT_CTES, ENRICHED_CTES
from cardwarden.plans.streams_sql import STREAM_HOURLY_CITY_ACTIVITY
from cardwarden.schema import (
    ACCOUNTS,
    BANK_TABLES,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
)
from tests.support import (
    account,
    assert_same_rows,
    card,
    client,
    collect_sorted_rows,
    run_sql,
    create_bank,
    read_stored_rows,
    terminal,
    transaction,
    write_tables,
)

CUTOFF = midnight(analytics.HOLDOUT_START)
PREDICTORS = [
    analytics.learn_decline_risk,
    analytics.learn_multi_city_risk,
    analytics.forecast_city_volume,
]
MODELS = [
    *PREDICTORS,
    analytics.learn_client_segments,
    analytics.learn_transaction_anomalies,
]


@pytest.fixture(scope="module")
def folder(sample_tables):
    return sample_tables / "sf0.1"


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(scores, dtype=float).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def log_loss(probabilities, labels) -> float:
    return -np.log(np.where(labels, probabilities, 1 - np.array(probabilities))).mean()


def test_decline_risk_beats_amount_and_base_rate_baselines(spark, folder):
    transactions = sorted(read_stored_rows(folder, TRANSACTIONS))
    holdout = [row for row in transactions if row[1] >= CUTOFF]
    base_rate = np.mean([row[5] == "REJECT" for row in transactions if row[1] < CUTOFF])
    ids, labels, probabilities = zip(
        *collect_sorted_rows(analytics.learn_decline_risk(spark, str(folder)))
    )

    assert list(zip(ids, labels)) == [(row[0], row[5] == "REJECT") for row in holdout]
    baseline_auc = area_under_curve([row[4] for row in holdout], labels)
    assert area_under_curve(probabilities, labels) > baseline_auc + 0.02
    assert log_loss(probabilities, labels) < log_loss([base_rate] * len(labels), labels)


def test_multi_city_risk_is_no_worse_than_prior_alert_count_baseline(spark, folder):
    sql = f"""
    WITH {ALERT_CTES}
    SELECT client_id, count(*) FILTER (trans_date >= '{CUTOFF}') > 0,
           count(*) FILTER (trans_date < '{CUTOFF}')
    FROM dim_clients LEFT JOIN (FROM alerts WHERE rule = 'multi_city') USING (client_id)
    GROUP BY ALL
    """
    expected = sorted(run_sql(folder, sql)[1])
    ids, labels, probabilities = zip(
        *collect_sorted_rows(analytics.learn_multi_city_risk(spark, str(folder)))
    )

    assert list(zip(ids, labels)) == [row[:2] for row in expected]
    baseline_auc = area_under_curve([row[2] for row in expected], labels)
    assert area_under_curve(probabilities, labels) >= baseline_auc
    assert log_loss(probabilities, labels) < log_loss(
        [np.mean(labels)] * len(labels), labels
    )


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    counts = Counter(
        {row[:2]: row[2] for row in run_sql(folder, STREAM_HOURLY_CITY_ACTIVITY)[1]}
    )
    cities = sorted({city for city, hour in counts if hour < CUTOFF})
    forecast_keys = [
        (city, CUTOFF + timedelta(hours=step)) for city in cities for step in range(168)
    ]
    forecast = collect_sorted_rows(analytics.forecast_city_volume(spark, str(folder)))

    assert [row[:3] for row in forecast] == [
        (*key, counts[key]) for key in forecast_keys
    ]
    model_error = sum(abs(actual - predicted) for *_, actual, predicted in forecast)
    baseline_error = sum(
        abs(counts[city, hour] - counts[city, hour - WEEK])
        for city, hour in forecast_keys
    )
    assert model_error < 0.8 * baseline_error


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def fit_reference_k_means(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


def test_segment_inertia_is_close_to_best_reference_k_means(spark, folder):
    sql = f"""
    WITH {ENRICHED_CTES}
    SELECT client_id, avg(CAST(oper_type IN ('WITHDRAW', 'DEPOSIT') AS INT)),
           avg(CAST(hour(trans_date) < 6 AS INT)), avg(ln(1 + abs(amt)))
    FROM owned GROUP BY ALL
    """
    clients = collect_sorted_rows(analytics.learn_client_segments(spark, str(folder)))
    assert_same_rows([row[:4] for row in clients], run_sql(folder, sql)[1])

    features = np.array([row[1:4] for row in clients])
    segments = np.array([row[4] for row in clients])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    best_inertia = min(
        compute_inertia(points, fit_reference_k_means(points, seed))
        for seed in range(10)
    )
    assert set(segments) == {0, 1, 2, 3}
    assert compute_inertia(points, segments) <= 1.1 * best_inertia


def test_injected_anomalies_score_highest_on_the_expected_component(spark):
    rng = random.Random(9)
    # Each anomaly injected for the "day" client uses a value that is normal for the "night" client.
    profiles = {"day": (13, "A", 100), "night": (2, "B", 50_000)}
    rows = [
        transaction(
            f"{key}{n}",
            f"03-{n % 28 + 1:02d} {hour:02d}:00",
            key,
            terminal_id,
            f"{amount:.2f}",
        )
        for key, (hour, terminal_id, mean_amount) in profiles.items()
        for n, amount in enumerate(
            mean_amount * rng.uniform(0.8, 1.2) for _ in range(300)
        )
    ]
    rows += [
        transaction("amount_surprise", "03-02 13:00", "day", "A", "50000"),
        transaction("time_surprise", "03-02 02:00", "day", "A", "100"),
        transaction("place_surprise", "03-02 13:00", "day", "B", "100"),
    ]
    tables = {
        CLIENTS: [client(key) for key in profiles],
        ACCOUNTS: [account(key, key) for key in profiles],
        CARDS: [card(key, key) for key in profiles],
        TERMINALS: [terminal("A"), terminal("B")],
        TRANSACTIONS: rows,
    }
    scores_pdf = (
        score_transaction_anomalies(create_bank(spark, tables))
        .toPandas()
        .set_index("trans_id")
    )
    assert len(scores_pdf) == len(rows)
    top_components = (
        scores_pdf.nlargest(3, "score").filter(like="_surprise").idxmax(axis=1)
    )
    assert list(top_components.index) == list(top_components)


@pytest.mark.parametrize("model", PREDICTORS)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, broken_tables, tmp_path, model
):
    def perturb_holdout_row(row):
        if row[1] < CUTOFF:
            return row
        return (
            *row[:5],
            "REJECT",
            row[6] if model is analytics.learn_decline_risk else "T1",
        )

    def get_predictions(folder) -> dict:
        return {
            row[:-2]: row[-1] for row in collect_sorted_rows(model(spark, str(folder)))
        }

    tables = {table: read_stored_rows(broken_tables, table) for table in BANK_TABLES}
    tables[TRANSACTIONS] = list(map(perturb_holdout_row, tables[TRANSACTIONS]))
    expected = get_predictions(broken_tables)
    assert len(set(expected.values())) > 1
    assert get_predictions(write_tables(tmp_path, tables)) == pytest.approx(expected)


@pytest.mark.parametrize("model", MODELS)
@pytest.mark.parametrize(
    "days", [[], ["02-22", "02-24"]], ids=["empty", "nothing to learn"]
)
def test_insufficient_data_produces_finite_outputs(spark, tmp_path, model, days):
    tables = {
        CLIENTS: [client()],
        ACCOUNTS: [account()],
        CARDS: [card()],
        TERMINALS: [terminal()],
    }
    tables[TRANSACTIONS] = [transaction(day, day) for day in days]
    rows = collect_sorted_rows(model(spark, str(write_tables(tmp_path, tables))))
    assert rows or not days
    assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in rows)
