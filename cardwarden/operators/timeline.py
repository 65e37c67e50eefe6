"""Skew-resistant operations on ordered events that avoid sending a hot entity to one task.

Windows over events are partitioned by entity and minute. Data needed across minute boundaries
is first reduced to a few rows per minute, which are then windowed by entity and day. The cost
is linear regardless of event density.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwarden.functions.times import DAY, HOUR, MINUTE, in_micros, to_micros
from cardwarden.operators.frequent import find_frequent_values
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sizes import materialize_if_large

# An entity's time bucket counts as skewed if it holds this fraction of all events.
_CROWDED_SHARE = 0.001


@dataclass(frozen=True)
class Timeline:
    """Column names for an event's entity key, timestamp and id."""

    entity: str
    time: str
    event_id: str


@dataclass(frozen=True)
class TimeBuckets:
    """Fixed time buckets of ``width`` microseconds that never cross midnight."""

    timeline: Timeline
    width: int

    @classmethod
    def dividing(cls, timeline: Timeline, *durations: timedelta) -> TimeBuckets:
        """Create the widest buckets that evenly divide a day and each of ``durations``."""
        if min(durations) <= timedelta(0):
            raise ValueError("durations must be positive")
        return cls(timeline, gcd(*map(in_micros, (DAY, *durations))))

    def covering(self, duration: timedelta) -> int:
        """Return the number of buckets needed to cover ``duration``, rounded up."""
        return -(-in_micros(duration) // self.width)

    def assign(self, events: DataFrame) -> DataFrame:
        """Add ``_at``, the event time in microseconds, and ``_slot``, its bucket index."""
        with_micros = events.withColumn("_at", to_micros(self.timeline.time))
        return with_micros.withColumn("_slot", F.expr(f"_at DIV {self.width}"))

    def into_days(
        self, df: DataFrame, before: timedelta, after: timedelta = timedelta(0)
    ) -> DataFrame:
        """Add ``_day``, padding each day with copies of the rows ``before`` and ``after`` it."""
        buckets_per_day = self.covering(DAY)
        first_day = f"(_slot - {self.covering(after)}) DIV {buckets_per_day}"
        last_day = f"(_slot + {self.covering(before)}) DIV {buckets_per_day}"
        return df.withColumn(
            "_day", F.expr(f"explode(sequence({first_day}, {last_day}))")
        )

    def in_own_day(self) -> Column:
        """Return a predicate that matches original rows, not the copies made by ``into_days``."""
        return F.expr(f"_day = _slot DIV {self.covering(DAY)}")

    def per_slot(self) -> WindowSpec:
        return Window.partitionBy("_slot", self.timeline.entity)

    def per_day(self) -> WindowSpec:
        return Window.partitionBy(self.timeline.entity, "_day")


def filter_events_near_anchors(
    events: DataFrame, anchors: DataFrame, timeline: Timeline, max_gap: timedelta
) -> DataFrame:
    """Return a small superset of the events within ``max_gap`` of an anchor of the same entity."""
    buckets = TimeBuckets.dividing(timeline, max_gap, HOUR)
    radius = buckets.covering(max_gap)
    nearby_buckets = F.expr(
        f"explode(sequence(_slot - {radius}, _slot + {radius})) AS _slot"
    )
    join_keys = materialize_if_large(
        buckets.assign(anchors).select(timeline.entity, nearby_buckets).distinct()
    )
    return lookup_join(
        buckets.assign(events), join_keys, join_keys.columns, "left_semi"
    ).select(events.columns)


def with_predecessors(
    events: DataFrame,
    timeline: Timeline,
    columns: Sequence[str],
    count: int,
    lookback: timedelta,
) -> DataFrame:
    """Keep the events whose ``count`` immediate predecessors all fall within ``lookback``.

    Events are ordered by time, then id. Adds ``previous``, an array of the predecessors'
    ``columns`` from newest to oldest, and ``gap_micros``, the time since the oldest.

    Predecessors are first resolved within a slice: a time bucket or, if any bucket is skewed,
    the part of a bucket that falls into one range partition.
    """
    buckets = TimeBuckets.dividing(timeline, MINUTE)
    order_cols = ("_at", timeline.event_id)
    payload = F.struct("_at", *columns)

    def build_lag_array(window: WindowSpec) -> Column:
        return F.array(*(F.lag(payload, i + 1).over(window) for i in range(count)))

    partitioned = _with_range_partition(
        buckets.assign(materialize_if_large(events)), timeline.entity, order_cols
    )
    slice_window = Window.partitionBy("_slot", "_range", timeline.entity).orderBy(
        *order_cols
    )
    lagged = partitioned.withColumns(
        {
            "previous": build_lag_array(slice_window),
            "_opens": F.isnull(F.lag("_at", count).over(slice_window)),
            "_closes": F.isnull(F.lead("_at", count).over(slice_window)),
        }
    )
    # Only a slice's first events still lack predecessors, which are earlier slices' last events.
    # These boundary rows share one partition per day; interior rows stay partitioned by slice.
    interior_key = F.expr("IF(_opens OR _closes, NULL, struct(_slot, _range))")
    boundary_window = Window.partitionBy(timeline.entity, "_day", "_interior").orderBy(
        *order_cols
    )
    predecessors = F.when(F.col("_opens"), build_lag_array(boundary_window)).otherwise(
        F.col("previous")
    )
    return (
        buckets.into_days(lagged.withColumn("_interior", interior_key), before=lookback)
        .withColumn("previous", predecessors)
        .where(buckets.in_own_day())
        .selectExpr(
            *events.columns,
            "previous",
            f"_at - previous[{count - 1}]._at AS gap_micros",
        )
        .where(f"gap_micros <= {in_micros(lookback)}")
    )


def with_session_id(
    periods: DataFrame,
    entity_col: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Add ``episode``, a per-entity session id that increments after a gap over ``max_gap``.

    Periods must not overlap. Pre-aggregate events into periods no longer than ``max_gap``, so
    that an entity's row count is bounded by the time range.
    """
    entity_window = Window.partitionBy(entity_col).orderBy(start_col)
    gap_micros = to_micros(start_col) - F.lag(to_micros(end_col)).over(entity_window)
    flagged = periods.withColumn("episode", gap_micros > in_micros(max_gap))
    return flagged.withColumn("episode", F.count_if("episode").over(entity_window))


def _with_range_partition(
    df: DataFrame, entity_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``_range``: a range partition id if a bucket is skewed (e.g. a bulk posting), else 0."""
    bucket_keys = df.select(F.concat_ws(" ", "_slot", entity_col).alias("slot"))
    if find_frequent_values(bucket_keys, ["slot"], _CROWDED_SHARE).isEmpty():
        return df.withColumn("_range", F.lit(0))
    return df.repartitionByRange(*order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
