"""Tests for SCD Type 1 dimension merges from a single batch or a series of snapshots."""

import random

from cardwarden.functions.times import midnight
from cardwarden.operators.merge import merge_dimension
from cardwarden.operators.snapshots import apply_snapshots, find_dropped_keys
from cardwarden.schema import CLIENTS, TERMINALS, Table, plain_fields
from tests.support import (
    FAR_FUTURE,
    at,
    client,
    create_df,
    march,
    collect_sorted_rows,
    terminal,
)

SNAPSHOTS = Table("snapshots", TERMINALS.fields + plain_fields(file_date="date"))


def test_merge_assigns_expected_action_to_each_key(spark):
    now = at("03-02 12:00")
    timestamps = {"created": at("03-01"), "updated": now}
    existing_rows = [
        client(key)
        for key in ("changed", "filled", "touched", "quiet", "gone", "needed")
    ]
    existing_rows.append(client("emptied", valid_to=FAR_FUTURE))
    batch = [
        client("changed", phone="+0-other", **timestamps),
        client("filled", valid_to=FAR_FUTURE, **timestamps),
        client("emptied", **timestamps),
        client("touched", **timestamps),
        client("new", **timestamps),
    ]
    merged_df = merge_dimension(
        create_df(spark, CLIENTS, existing_rows),
        create_df(spark, CLIENTS, batch),
        CLIENTS,
        live_keys=create_df(spark, CLIENTS, [client("quiet")] * 2),
        needed_keys=create_df(spark, CLIENTS, [client("needed")] * 2),
    )
    assert collect_sorted_rows(merged_df) == [
        (*client("changed", phone="+0-other", updated=now), "updated"),
        (*client("emptied", updated=now), "updated"),
        (*client("filled", valid_to=FAR_FUTURE, updated=now), "updated"),
        (*client("gone"), "deleted"),
        (*client("needed"), "held"),
        (*client("new", **timestamps), "inserted"),
        (*client("quiet"), "unchanged"),
        (*client("touched"), "unchanged"),
    ]

    target_df = merged_df.drop("action")
    remerged_df = merge_dimension(target_df, create_df(spark, CLIENTS, batch), CLIENTS)
    assert collect_sorted_rows(remerged_df) == [
        (*row, "unchanged") for row in collect_sorted_rows(target_df)
    ]


def test_apply_snapshots_matches_sequential_daily_merges(spark):
    rng = random.Random(5)
    keys = [f"T{i}" for i in range(200)]
    days = [march(2), march(3), march(7), march(8)]
    existing_rows = [
        terminal(key, rng.choice("AB")) for key in keys if rng.random() < 0.7
    ]

    state, snapshots, dropped_keys = {row[0]: row for row in existing_rows}, [], []
    for day in days:
        timestamp = midnight(day)
        snapshot_keys = (key for key in keys if rng.random() < 0.7)
        rows = [
            terminal(key, rng.choice("AB"), timestamp, timestamp)
            for key in snapshot_keys
        ]
        snapshots += [(*row, day) for row in rows]
        previous_state, state = state, {}
        for row in rows:
            old_row = previous_state.get(row[0], row)
            state[row[0]] = (
                old_row if old_row[:4] == row[:4] else (*row[:4], old_row[4], timestamp)
            )
        dropped_keys += [(key, day) for key in previous_state.keys() - state.keys()]

    inputs = create_df(spark, TERMINALS, existing_rows), create_df(
        spark, SNAPSHOTS, snapshots
    )
    states_df = apply_snapshots(*inputs, TERMINALS, days)
    assert collect_sorted_rows(states_df.where("final"), *TERMINALS.columns) == sorted(
        state.values()
    )
    assert states_df.where("deleted").count() == len(dropped_keys)
    assert collect_sorted_rows(
        find_dropped_keys(*inputs, TERMINALS.key, days)
    ) == sorted(dropped_keys)
