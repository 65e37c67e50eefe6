"""Logistic regression that is trained with MLlib and scored as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.storage.scratch import write_measured

# L2 penalty on standardised coefficients, in pseudo-examples. Its effect shrinks as data grows.
_PRIOR_EXAMPLES = 2.0
# Bin width. Features are indicators and logarithms, so finer resolution isn't needed.
_GRID_STEP = 0.125


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a model and return the probability that ``label`` is true, as a column over ``features``.

    Examples are binned and counted in one pass, and the optimiser iterates over the weighted
    bins, whose number doesn't grow with the data. Unless both classes of the boolean ``label``
    are present, no model is fitted and the smoothed base rate is returned.
    """
    feature_cols = [F.col(name).cast("double") for name in features]
    binned_cols = [
        (F.rint(v / _GRID_STEP) * _GRID_STEP).alias(n)
        for v, n in zip(feature_cols, features)
    ]
    bins_df, metrics = write_measured(
        train_df.groupBy(*binned_cols, F.col(label).cast("int").alias("label")).count(),
        size=F.expr("nvl(sum(count), 0)"),
        positives=F.expr("nvl(sum(count * label), 0)"),
    )
    if metrics["positives"] in (0, metrics["size"]):
        return F.lit((metrics["positives"] + 1) / (metrics["size"] + 2))
    reg_param = _PRIOR_EXAMPLES / metrics["size"]
    estimator = LogisticRegression(weightCol="count", regParam=reg_param, tol=1e-4)
    model = estimator.fit(
        bins_df.withColumn("features", array_to_vector(F.array(*features)))
    )
    terms = (
        value * float(weight) for value, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
