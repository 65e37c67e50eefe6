"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.sizes import (
    fits_broadcast,
    get_shuffle_partitions,
    materialize_if_large,
)
from cardwarden.storage.scratch import write_measured

# Salts hash to arbitrary partitions, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 8


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row, or only a few, per join key.

    The lookup table is broadcast only if all of its inputs together fit the session's
    broadcast threshold. Otherwise both sides are shuffled, and adaptive query execution splits
    skewed partitions. It only does so when no other operator shares the join's two shuffles,
    so a hash of the keys is added as an extra join key. This prevents upstream aggregates and
    downstream windows or aggregates from sharing the join's partitioning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    key_hash = F.xxhash64(*keys)
    left = df.withColumn("_route", key_hash)
    right = lookup_df.withColumn("_route", key_hash)
    return left.join(right, ["_route", *keys], how).drop("_route")


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Callable[[], Sequence[str | None]],
    salt_by: str,
    how: str = "inner",
    more_keys: Sequence[str] = (),
) -> DataFrame:
    """Run a ``lookup_join`` with salting, for data that is expected to have hot keys.

    A hot key's rows are distributed across all partitions by hashing ``salt_by``, and its lookup
    row is replicated once per salt. ``hot_keys`` is only called if neither side can be broadcast.
    """
    hot_values = [] if fits_broadcast(lookup_df) or fits_broadcast(df) else hot_keys()
    if not hot_values:
        return lookup_join(df, lookup_df, [key, *more_keys], how)
    salts_per_hot_key = _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    num_salts = F.when(
        F.col(key).isin(hot_values) | F.isnull(key), salts_per_hot_key
    ).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted, replicated, [key, *more_keys, "_salt"], how).drop(
        "_salt"
    )


def join_without_broadcast(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Sort-merge join ``df`` to the full key set of a table or batch, never broadcasting it.

    Keys compress so well that a million of them can fall under the broadcast threshold. But there
    are about as many keys as rows, so broadcasting them through the driver would save little.
    """
    return df.join(keys_df.hint("merge"), key, how)


def with_membership(
    df: DataFrame, members: DataFrame, on: str | Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether each row's key exists in ``members``."""
    keys = [on] if isinstance(on, str) else list(on)
    flagged = members.select(*keys).distinct().withColumn(output_col, F.lit(True))
    return lookup_join(df, flagged, keys, "left").withColumn(
        output_col, F.isnotnull(output_col)
    )


def filter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: str, max_key: str | None = None
) -> DataFrame:
    """Filter a large ``history`` to the keys in ``batch``, avoiding a shuffle where possible.

    Ids tend to increase over time, so few batch keys are at or below the history's ``max_key``,
    which is computed with a scan if not provided. Those few can be broadcast, and filtering on
    their range enables Parquet file skipping.
    """
    batch_keys = batch.select(key)
    if not (fits_broadcast(history) and fits_broadcast(batch_keys)):
        max_key = max_key or history.agg(F.max(key)).first()[0]
        candidate_keys = batch_keys.where(F.col(key) <= max_key).distinct()
        batch_keys, metrics = write_measured(
            candidate_keys, first=F.min(key), last=F.max(key)
        )
        history = history.where(F.col(key).between(metrics["first"], metrics["last"]))
    return lookup_join(history, batch_keys, key, "left_semi")


def keys_in_use(
    candidates: DataFrame, child_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the ``candidates`` (a small, single-column key set) that ``child_df`` references."""
    [key] = candidates.columns
    candidates = materialize_if_large(candidates)
    references = child_df.selectExpr(f"{foreign_key} AS {key}")
    if fits_broadcast(candidates):
        return lookup_join(references, candidates, key, "left_semi").distinct()
    return references.distinct().join(candidates, key, "left_semi")
