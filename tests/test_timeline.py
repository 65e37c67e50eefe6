"""Tests that the time-bucketed operators match brute-force pairwise comparison of events."""

import random
from collections import namedtuple
from datetime import timedelta

import pytest

from cardwarden.functions.times import DAY, HOUR, MINUTE, in_micros
from cardwarden.operators.proximity import (
    find_nearest_in_other_location,
    with_shortest_window_met,
)
from cardwarden.operators.timeline import (
    Timeline,
    filter_events_near_anchors,
    with_session_id,
    with_predecessors,
)
from cardwarden.operators.trailing import summarize_trailing_window
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    layout,
    collect_sorted_rows,
    count_shuffled_rows,
    collect_column,
)

Event = namedtuple("Event", "id who time place")
EVENTS = layout(id="string", who="string", time="timestamp_ntz", place="string")
TIMELINE = Timeline(entity="who", time="time", event_id="id")
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(scope="module", params=[1, 2])
def events(request) -> list[Event]:
    """Generate events around midnight with bursts, ties, long single-location runs and sparse days."""
    rng = random.Random(request.param)
    # Per entity: event count, time step, maximum steps from midnight, and locations to sample.
    profiles = {
        "dense": (250, timedelta(seconds=5), 40, "AAAAAAAAABC"),
        "tied": (30, HOUR, 1, "ABC"),
        "steady": (150, 5 * MINUTE, 60, "A" * 25 + "B"),
        "sparse": (60, HOUR / 2, 100, "AB"),
        "at home": (20, MINUTE, 30, "A"),
    }
    generated = []
    for entity, (count, spacing, max_steps, locations) in profiles.items():
        for _ in range(count):
            offset = (
                rng.randint(-max_steps, max_steps) * spacing
                + rng.choice([0, 0, 1, -1]) * ONE_MICROSECOND
            )
            event_id = f"{rng.random():.12f}"
            generated.append(
                Event(event_id, entity, at("03-22") + offset, rng.choice(locations))
            )
    return generated


def find_events_at_other_places(event: Event, events: list[Event]) -> list[Event]:
    return [
        other
        for other in events
        if other.who == event.who and other.place != event.place
    ]


def in_order(events) -> list[Event]:
    return sorted(events, key=lambda event: (event.time, event.id))


@pytest.mark.parametrize(
    "limits", [[HOUR], [timedelta(seconds=10), 7 * MINUTE, 30 * HOUR]]
)
def test_shortest_window_met_matches_brute_force(spark, events, limits):
    def expected_row(event):
        others = find_events_at_other_places(event, events)
        candidates = [
            other for other in others if other.time.date() <= event.time.date()
        ]
        gap = min(
            (abs(other.time - event.time) for other in candidates),
            default=timedelta.max,
        )
        return event.id, min((limit for limit in limits if gap <= limit), default=None)

    result_df = with_shortest_window_met(
        create_df(spark, EVENTS, events), TIMELINE, "place", limits
    )
    assert collect_sorted_rows(result_df, "id", "limit_met") == sorted(
        map(expected_row, events)
    )


@pytest.mark.parametrize("reach", [timedelta(seconds=20), HOUR])
def test_finds_nearest_earlier_and_later_event_in_other_location(spark, events, reach):
    def find_nearest(event, direction):
        others = find_events_at_other_places(event, events)
        candidates = [
            (direction * (other.time - event.time), other.id) for other in others
        ]
        nearest = min(
            (pair for pair in candidates if timedelta(0) <= pair[0] <= reach),
            default=None,
        )
        return (
            (nearest[1], direction * in_micros(nearest[0])) if nearest else (None, None)
        )

    expected = [
        (event.id, *find_nearest(event, -1), *find_nearest(event, 1))
        for event in events
    ]
    result_df = find_nearest_in_other_location(
        create_df(spark, EVENTS, events), TIMELINE, "place", reach
    )
    columns = "id", "earlier.id", "earlier.gap_micros", "later.id", "later.gap_micros"
    assert collect_sorted_rows(result_df, *columns) == sorted(
        row for row in expected if row[1] or row[3]
    )


@pytest.mark.parametrize(
    ("count", "reach"), [(1, HOUR), (3, 20 * MINUTE), (2, 2 * DAY)]
)
@pytest.mark.parametrize(
    "crowded_share", [1.0, 0.001], ids=["whole slots", "crowded slots"]
)
def test_predecessors_match_brute_force(
    spark, events, count, reach, crowded_share, monkeypatch
):
    monkeypatch.setattr("cardwarden.operators.timeline._CROWDED_SHARE", crowded_share)
    expected = []
    for entity in {event.who for event in events}:
        entity_events = in_order(event for event in events if event.who == entity)
        for index, event in enumerate(entity_events[count:]):
            predecessors = entity_events[index : index + count][::-1]
            if (gap := event.time - predecessors[-1].time) <= reach:
                expected.append(
                    (event.id, [other.id for other in predecessors], in_micros(gap))
                )

    result_df = with_predecessors(
        create_df(spark, EVENTS, events), TIMELINE, ["id"], count, reach
    )
    assert collect_sorted_rows(result_df, "id", "previous.id", "gap_micros") == sorted(
        expected
    )


@pytest.mark.parametrize("span", [HOUR, 1.5 * MINUTE, 2.5 * HOUR])
def test_trailing_window_matches_brute_force(spark, events, span):
    def expected_row(event):
        entity_events = (other for other in events if other.who == event.who)
        in_window = in_order(
            other
            for other in entity_events
            if event.time - span <= other.time <= event.time
        )
        locations = sorted({other.place for other in in_window})
        return event.id, event.who, len(in_window), in_window[0].id, locations

    result_df = summarize_trailing_window(
        create_df(spark, EVENTS, events), TIMELINE, "place", span
    )
    assert collect_sorted_rows(result_df) == sorted(map(expected_row, events))


def test_trailing_window_shuffles_low_volume_entities_once(spark):
    noon = at("03-01 12:00")
    low_volume_events = [
        Event(f"{entity}{n}", entity, noon + n * MINUTE, "A")
        for entity in "xyz"
        for n in range(50)
    ]
    result_df = summarize_trailing_window(
        create_df(spark, EVENTS, low_volume_events), TIMELINE, "place", HOUR
    )
    assert (
        len(low_volume_events)
        <= count_shuffled_rows(result_df)
        < 1.5 * len(low_volume_events)
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_trailing_window_edge_cases_match_for_low_and_high_volume_entities(
    request, session
):
    before_midnight = at("03-01 23:00")
    midnight = at("03-02")
    # Event id, time and location, followed by the expected window count, first id and locations.
    edge_cases = [
        (None, before_midnight, "A", 2, "b", ["A"]),
        ("b", before_midnight, "A", 2, "b", ["A"]),
        ("c", midnight, None, 5, "b", ["A", "B"]),
        ("c", midnight, None, 5, "b", ["A", "B"]),
        (None, midnight, "B", 5, "b", ["A", "B"]),
        ("b", midnight + ONE_MICROSECOND, "", 4, None, ["", "B"]),
        ("d", at("03-05"), None, 1, "d", []),
    ]
    events = [Event("nobody's", None, before_midnight, "A")]
    expected = []
    for entity, burst_size in (("quiet", 60), ("dense", 61)):
        cases = (
            edge_cases + [("e", at("03-09"), "A", burst_size, "e", ["A"])] * burst_size
        )
        events += [
            Event(event_id, entity, time, location)
            for event_id, time, location, *_ in cases
        ]
        events.append(Event("undated", entity, None, "A"))
        expected += [(event_id, entity, *summary) for event_id, _, _, *summary in cases]

    df = create_df(request.getfixturevalue(session), EVENTS, events)
    assert_same_rows(
        collect_sorted_rows(summarize_trailing_window(df, TIMELINE, "place", HOUR)),
        expected,
    )
    assert (
        collect_sorted_rows(
            summarize_trailing_window(df.where("false"), TIMELINE, "place", HOUR)
        )
        == []
    )


def test_anchor_filter_keeps_all_events_in_range_and_none_beyond_twice_the_range(
    spark, events
):
    anchors, max_gap = events[::40], 20 * MINUTE

    def ids_within(limit):
        pairs = ((event, anchor) for event in events for anchor in anchors)
        return {
            e.id for e, a in pairs if e.who == a.who and abs(e.time - a.time) <= limit
        }

    input_dfs = create_df(spark, EVENTS, events), create_df(spark, EVENTS, anchors)
    result_df = filter_events_near_anchors(*input_dfs, TIMELINE, max_gap)
    assert (
        ids_within(max_gap)
        <= set(collect_column(result_df, "id"))
        <= ids_within(2 * max_gap)
    )


def test_new_session_starts_only_when_inactivity_exceeds_gap(spark):
    intervals = [
        ("x", at("03-01 09:00"), at("03-01 10:00")),
        ("x", at("03-02 10:00"), at("03-02 11:00")),
        ("x", at("03-03 11:00") + ONE_MICROSECOND, at("03-03 12:00")),
        ("y", at("03-09"), at("03-09")),
    ]
    df = create_df(
        spark,
        layout(who="string", start="timestamp_ntz", end="timestamp_ntz"),
        intervals,
    )
    sessionized_df = with_session_id(df, "who", "start", "end", DAY)
    assert [row[-1] for row in collect_sorted_rows(sessionized_df)] == [0, 0, 1, 0]
