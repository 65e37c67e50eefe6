"""Compute trailing-window aggregates for every event without large sliding frames.

Most entities have few events in any hour, so a plain sliding window partitioned by entity and
day aggregates them with one shuffle.

Spark recomputes a sliding frame for each row, which is quadratic for a dense entity: one with
more than 60 events in any hourly bucket. Its frames are instead assembled from three running
aggregates over time buckets of at most a minute:

    | bucket one span back |     full buckets in between   |  the event's own bucket  |
              [---- echo --|----------- between -----------|---- own ----]
         time - span                                                    time

``echo`` rows are copies of the events shifted forward by one span, into the bucket that needs
them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import HOUR, MINUTE, in_micros
from cardwarden.operators.frames import union_all
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sizes import materialize_if_large
from cardwarden.operators.timeline import TimeBuckets, Timeline


def summarize_trailing_window(
    events: DataFrame, timeline: Timeline, label_col: str, span: timedelta
) -> DataFrame:
    """For each event, aggregate its entity's events over the trailing ``span``.

    Both bounds are inclusive. Returns the event's id and entity, the ``events`` count, the
    ``first_id`` by time and id, and the sorted distinct non-null ``labels``. Events with a null
    entity or time are dropped.
    """
    entity_col = timeline.entity
    hourly_buckets = TimeBuckets.dividing(timeline, HOUR)
    has_entity_and_time = F.isnotnull(entity_col) & F.isnotnull(timeline.time)
    df = hourly_buckets.assign(materialize_if_large(events).where(has_entity_and_time))
    df = df.withColumnsRenamed({timeline.event_id: "_id", label_col: "_label"})
    dense_buckets = (
        df.groupBy(entity_col, "_slot").count().where(f"count > {HOUR // MINUTE}")
    )
    dense_entities = materialize_if_large(
        dense_buckets.selectExpr(entity_col, "true AS _dense").distinct()
    )
    df = lookup_join(df, dense_entities, entity_col, "left")
    summaries = (
        _aggregate_sparse(df.where("_dense IS NULL"), hourly_buckets, span),
        _aggregate_dense(
            df.where("_dense"), TimeBuckets.dividing(timeline, MINUTE, span), span
        ),
    )
    output_cols = (
        F.col("_id").alias(timeline.event_id),
        entity_col,
        "events",
        "first_id",
        "labels",
    )
    return union_all(summary.select(*output_cols) for summary in summaries)


def _aggregate_sparse(
    df: DataFrame, buckets: TimeBuckets, span: timedelta
) -> DataFrame:
    """Add trailing aggregates using a sliding window per entity and day, padded by ``span``."""
    trailing_window = buckets.per_day().orderBy("_at").rangeBetween(-in_micros(span), 0)
    # Match the dense path: prefer a non-null id among events with the same time and label.
    peer_window = buckets.per_day().orderBy("_at", "_label").rangeBetween(0, 0)
    aggregates = {
        "events": F.count("*").over(trailing_window),
        "first_id": F.min(F.struct("_at", "_least_id")).over(trailing_window)[
            "_least_id"
        ],
        "labels": F.sort_array(F.collect_set("_label").over(trailing_window)),
    }
    return (
        buckets.into_days(df, before=span)
        .withColumn("_least_id", F.min("_id").over(peer_window))
        .withColumns(aggregates)
        # Recomputing the bucket index is cheaper than carrying it through the shuffle.
        .withColumn("_slot", F.expr(f"_at DIV {buckets.width}"))
        .where(buckets.in_own_day())
    )


def _aggregate_dense(df: DataFrame, buckets: TimeBuckets, span: timedelta) -> DataFrame:
    """Add trailing aggregates, limiting event windows to one bucket's distinct timestamps."""
    entity_col = buckets.timeline.entity
    df = materialize_if_large(df.select(entity_col, "_at", "_id", "_label"))
    # Events with the same timestamp share a frame, so pre-aggregate them to one row per label.
    preaggregated = df.groupBy(entity_col, "_at", "_label").agg(
        F.min("_id").alias("_id"), F.count("*").alias("_events")
    )
    # Both sides grow with the event count, so use a sort-merge join rather than a broadcast.
    frame_aggregates = _aggregate_window_frames(preaggregated, buckets, span).hint(
        "merge"
    )
    return df.withColumn("_alike", F.struct("_label")).join(
        frame_aggregates, [entity_col, "_at", "_alike"]
    )


def _aggregate_window_frames(
    df: DataFrame, buckets: TimeBuckets, span: timedelta
) -> DataFrame:
    """Aggregate each row's trailing frame, weighting rows by their ``_events`` count."""
    entity_col = buckets.timeline.entity
    bucket_window = buckets.per_slot()
    bucket_index = F.expr(f"_at DIV {buckets.width}")
    originals = df.selectExpr("* EXCEPT (_id)", "struct(_at, _id) AS _first")
    originals_and_shifted = (
        originals.withColumn("_role", F.expr("explode(array('own', 'echo'))"))
        .withColumn("_at", F.expr(f"_at + IF(_role = 'echo', {in_micros(span)}, 0)"))
        .withColumn("_slot", bucket_index)
    )
    preceding_totals = _aggregate_preceding_buckets(
        originals.withColumn("_slot", bucket_index), buckets, span
    )

    def build_running_aggregates(condition: str, order_by: Column) -> Column:
        window = bucket_window.orderBy(order_by)
        return F.struct(
            F.expr(f"sum(IF({condition}, _events, 0))").over(window).alias("events"),
            F.expr(f"min(IF({condition}, _first, NULL))").over(window).alias("first"),
            F.expr(f"collect_set(IF({condition}, _label, NULL))")
            .over(window)
            .alias("labels"),
        )

    preceding_labels = F.first("_labels", ignorenulls=True).over(
        bucket_window.orderBy("_at")
    )
    all_labels = "concat(_old.labels, nvl(_labels, array()), _new.labels)"
    return (
        originals_and_shifted.unionByName(preceding_totals, allowMissingColumns=True)
        .withColumn("_old", build_running_aggregates("_role = 'echo'", F.desc("_at")))
        .where("_role <> 'echo'")
        .withColumns(
            {
                "_new": build_running_aggregates("true", F.asc("_at")),
                "_labels": preceding_labels,
            }
        )
        .where("_role = 'own'")
        .selectExpr(
            entity_col,
            "_at",
            "struct(_label) AS _alike",
            "_old.events + _new.events AS events",
            "least(_old.first, _new.first)._id AS first_id",
            f"sort_array(array_distinct({all_labels})) AS labels",
        )
    )


def _aggregate_preceding_buckets(
    events: DataFrame, buckets: TimeBuckets, span: timedelta
) -> DataFrame:
    """For each bucket, aggregate the earlier buckets fully covered by all its events' frames."""
    entity_col = buckets.timeline.entity
    bucket_totals = events.groupBy(entity_col, "_slot").agg(
        F.sum("_events").alias("_events"),
        F.min("_first").alias("_first"),
        F.collect_set("_label").alias("_labels"),
        F.lit("between").alias("_role"),
        (F.col("_slot") * buckets.width).alias("_at"),
    )
    num_full_buckets = buckets.covering(span) - 1
    if num_full_buckets == 0:
        return bucket_totals.where("false")
    preceding_window = (
        buckets.per_day().orderBy("_slot").rangeBetween(-num_full_buckets, -1)
    )
    return (
        buckets.into_days(bucket_totals, before=span)
        .withColumns(
            {
                "_events": F.sum("_events").over(preceding_window),
                "_first": F.min("_first").over(preceding_window),
                "_labels": F.array_distinct(
                    F.flatten(F.collect_list("_labels").over(preceding_window))
                ),
            }
        )
        .where(buckets.in_own_day() & F.isnotnull("_events"))
        .drop("_day")
    )
