"""Find events of the same entity that are close in time but in different locations.

The algorithm avoids a pairwise self-join of the events:

1. Events are aggregated into *visits*, one per entity, time bucket and location. This reduces
   a high-volume entity to a few rows per bucket before the shuffle.
2. Each day's visits are scanned once forwards and once backwards to find every visit's
   *neighbors*: the entity's nearest earlier and later events in another location.
3. The few visits with a neighbor within the time limit are kept and joined back to the events.

The events are therefore read twice, and materialized if large; pass only the columns needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwarden.functions.times import MINUTE, in_micros
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sizes import materialize_if_large
from cardwarden.operators.timeline import TimeBuckets, Timeline

# The sign of the time offset for each search direction.
_DIRECTION_SIGNS = {"earlier": -1, "later": 1}


def with_shortest_window_met(
    events: DataFrame,
    timeline: Timeline,
    location_col: str,
    time_limits: Sequence[timedelta],
) -> DataFrame:
    """Add ``limit_met``: the shortest time limit within which the entity was in another location.

    Limits are inclusive and apply in both directions, but the lookahead stops at the end of
    the event's day, so a day's results are final once the day is over. The column is null if
    no limit is met. Events with a null location are never matched.
    """
    buckets = TimeBuckets.dividing(timeline, min(time_limits))
    keys = ["_slot", timeline.entity, location_col]
    bucketed = buckets.assign(materialize_if_large(events))
    visits = (
        bucketed.where(F.isnotnull(location_col))
        .groupBy(keys)
        .agg(
            _neighbor_struct("earlier", "max(_at)", location_col).alias("_as_earlier"),
            _neighbor_struct("later", "min(_at)", location_col).alias("_as_later"),
        )
    )
    matched_visits = _filter_visits_near_other_locations(
        visits, buckets, location_col, max(time_limits), across_midnight=False
    )
    # A bucket is no longer than the shortest limit, so two locations in one bucket meet every limit.
    gap = F.expr("IF(_shared, 0, least(_at - _earlier.at, _later.at - _at))")
    limits_met = [
        F.when(gap <= in_micros(limit), F.lit(limit)) for limit in sorted(time_limits)
    ]
    joined = lookup_join(bucketed, matched_visits, keys, "left")
    return joined.select(*events.columns, F.coalesce(*limits_met).alias("limit_met"))


def find_nearest_in_other_location(
    events: DataFrame, timeline: Timeline, location_col: str, max_gap: timedelta
) -> DataFrame:
    """Return events whose entity has an event in another location within ``max_gap``.

    Adds the structs ``earlier`` and ``later``: the nearest such neighbor at or before, and at or
    after, the event's time, or null. Each has an ``id``, a ``place`` and ``gap_micros`` (the
    neighbor's time minus the event's). Ties on time are broken by the smallest id.
    """
    buckets = TimeBuckets.dividing(timeline, MINUTE)
    keys = ["_slot", timeline.entity, location_col]
    bucketed = buckets.assign(
        materialize_if_large(events.where(F.isnotnull(location_col)))
    )
    neighbor_aggs = [
        F.min(
            _neighbor_struct(direction, "_at", location_col, timeline.event_id)
        ).alias(f"_as_{direction}")
        for direction in _DIRECTION_SIGNS
    ]
    visits = bucketed.groupBy(keys).agg(*neighbor_aggs)
    matched_visits = _filter_visits_near_other_locations(
        visits, buckets, location_col, max_gap, across_midnight=True
    )
    candidates = materialize_if_large(lookup_join(bucketed, matched_visits, keys))

    # For buckets with multiple locations, repeat the scan over their distinct timestamps.
    by_timestamp = candidates.where("_shared").groupBy(*keys, "_at").agg(*neighbor_aggs)
    by_timestamp = _with_nearest_other_locations(
        by_timestamp, buckets.per_slot(), "_at", ties_count=True
    )
    bucket_neighbors = by_timestamp.select(
        *keys, "_at", F.struct("_earlier", "_later").alias("_in_slot")
    )

    def nearest_neighbor(direction: str) -> Column:
        neighbor = F.coalesce(f"_in_slot._{direction}", f"_{direction}")
        gap = (neighbor.at - F.col("_at")).alias("gap_micros")
        details = F.struct(neighbor.id.alias("id"), neighbor.place.alias("place"), gap)
        return F.when(F.abs(gap) <= in_micros(max_gap), details).alias(direction)

    return (
        lookup_join(candidates, bucket_neighbors, [*keys, "_at"], "left")
        .select(*events.columns, *map(nearest_neighbor, _DIRECTION_SIGNS))
        .where("earlier IS NOT NULL OR later IS NOT NULL")
    )


def _neighbor_struct(
    direction: str, time_sql: str, location_col: str, event_id: str = "''"
) -> Column:
    """Build a struct for an event as a neighbor in ``direction``; nearer neighbors sort first."""
    rank = f"{_DIRECTION_SIGNS[direction]} * {time_sql}"
    return F.expr(
        f"struct({rank} AS rank, {event_id} AS id, {location_col} AS place, {time_sql} AS at)"
    )


def _filter_visits_near_other_locations(
    visits: DataFrame,
    buckets: TimeBuckets,
    location_col: str,
    max_gap: timedelta,
    across_midnight: bool,
) -> DataFrame:
    """Keep the visits whose entity was in another location within ``max_gap``.

    Adds ``_shared`` (whether the same bucket has another location) and the neighbors ``_earlier``
    and ``_later`` from other buckets. Days with a single location, the common case, are filtered
    out before the scans.
    """
    day_window = buckets.per_day()
    multi_location_visits = (
        buckets.into_days(
            visits, before=max_gap, after=max_gap if across_midnight else timedelta(0)
        )
        .withColumn(
            "_moves",
            F.min(location_col).over(day_window)
            != F.max(location_col).over(day_window),
        )
        .where("_moves")
        .withColumn(
            "_shared",
            F.count("*").over(day_window.orderBy("_slot").rangeBetween(0, 0)) > 1,
        )
    )
    min_gap_sql = "least(_as_later.at - _earlier.at, _later.at - _as_earlier.at)"
    return materialize_if_large(
        _with_nearest_other_locations(
            multi_location_visits, day_window, "_slot", ties_count=False
        )
        .where(buckets.in_own_day())
        .where(f"_shared OR {min_gap_sql} <= {in_micros(max_gap)}")
        .select(
            buckets.timeline.entity,
            "_slot",
            location_col,
            "_shared",
            "_earlier",
            "_later",
        )
    )


def _with_nearest_other_locations(
    df: DataFrame, window: WindowSpec, time_col: str, ties_count: bool
) -> DataFrame:
    """Add ``_earlier`` and ``_later``: each row's nearest neighbors in another location.

    Rows are scanned forwards for ``_earlier`` and backwards for ``_later``. The result is the
    last event scanned or, if that is in the current row's location, the event just before the
    last location change.
    """
    for direction, sign in _DIRECTION_SIGNS.items():
        event_col = f"_as_{direction}"
        scan_window = window.orderBy("_step", F.desc(event_col))
        preceding_window = window.orderBy("_step")
        preceding_window = preceding_window.rangeBetween(
            Window.unboundedPreceding, 0 if ties_count else -1
        )
        before_last_change = F.expr(
            f"min(IF(_previous.place <> {event_col}.place, _previous, NULL))"
        )
        df = (
            df.withColumn("_step", F.col(time_col) * -sign)
            .withColumn("_previous", F.lag(event_col).over(scan_window))
            .withColumns(
                {
                    "_latest": F.min(event_col).over(preceding_window),
                    "_left": before_last_change.over(preceding_window),
                }
            )
            .withColumn(
                f"_{direction}",
                F.expr(f"IF(_latest.place <> {event_col}.place, _latest, _left)"),
            )
        )
    return df.drop("_step", "_previous", "_latest", "_left")
