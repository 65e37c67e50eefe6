"""Tests that components and distances match a breadth-first search, including on chains, cycles and hubs."""

import random
from collections import defaultdict

import pytest

from cardwarden.operators import graph
from tests.support import create_df, layout, collect_sorted_rows

MEMBERSHIPS_TABLE = layout(node="string", link="string")
NODES_TABLE = layout(node="string")


def make_chain(prefix: str, length: int, closed: bool = False) -> list[tuple[str, str]]:
    num_links = length if closed else length + 1
    pairs = [
        (node, (node + offset) % num_links)
        for node in range(length)
        for offset in (0, 1)
    ]
    return [(f"{prefix}{node:04d}", f"{prefix}{link}") for node, link in pairs]


@pytest.fixture(scope="module")
def memberships() -> list[tuple[str, str]]:
    rng = random.Random(3)
    random_edges = {
        (f"t{n}", f"t{rng.randrange(330)}") for n in range(200) for _ in range(2)
    }
    hub_edges = [(f"h{n}", "hub") for n in range(300)] + [("line0000", "hub")]
    parallel_edges = [
        (node, link) for node in ("twin1", "twin2") for link in ("same1", "same2")
    ]
    cycle_edges = make_chain("ring", 21, closed=True) + make_chain(
        "unreached", 9, closed=True
    )
    return [
        *random_edges,
        *hub_edges,
        *parallel_edges,
        *cycle_edges,
        *make_chain("line", 70),
        ("alone", "own"),
    ]


def compute_distances(source: str, memberships) -> dict[str, int]:
    distances, frontier = {source: 0}, {source}
    while frontier:
        links = {link for node, link in memberships if node in frontier}
        frontier = {node for node, link in memberships if link in links} - set(
            distances
        )
        distances |= dict.fromkeys(frontier, max(distances.values()) + 1)
    return distances


def test_connected_components_match_bfs(spark, memberships):
    actual = defaultdict(set)
    components_df = graph.connected_components(
        create_df(spark, MEMBERSHIPS_TABLE, memberships)
    )
    for node, component in collect_sorted_rows(components_df):
        actual[component].add(node)

    expected = {
        frozenset(compute_distances(node, memberships)) for node in dict(memberships)
    }
    assert set(map(frozenset, actual.values())) == {
        nodes for nodes in expected if len(nodes) > 1
    }
    assert all(component in nodes for component, nodes in actual.items())


def test_finds_nearest_source_and_breaks_ties_by_smallest_id(spark, memberships):
    sources = ["line0020", "line0050", "ring0003", "t1", "t2", "t3", "twin2", "alone"]
    candidates = defaultdict(list)
    for source in sources:
        for node, hops in compute_distances(source, memberships).items():
            candidates[node].append((hops, source))

    sources_df = create_df(spark, NODES_TABLE, zip(sources))
    result_df = graph.find_nearest_sources(
        create_df(spark, MEMBERSHIPS_TABLE, memberships), sources_df
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, *min(pairs)) for node, pairs in candidates.items()
    )


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    write_calls = []
    original_write = graph.write_measured

    def write_spy(df, **metrics):
        write_calls.append(metrics)
        assert len(write_calls) < 40
        return original_write(df, **metrics)

    monkeypatch.setattr(graph, "write_measured", write_spy)
    chain_df = create_df(spark, MEMBERSHIPS_TABLE, make_chain("n", 1000))
    distances_df = graph.find_nearest_sources(
        chain_df, create_df(spark, NODES_TABLE, [("n0000",)])
    )
    assert collect_sorted_rows(distances_df, "node", "hops") == [
        (f"n{hops:04d}", hops) for hops in range(1000)
    ]
    assert (
        graph.connected_components(chain_df).select("component").distinct().count() == 1
    )


def test_propagate_scores_respects_weights_and_preserves_total(spark):
    table = layout(node="string", link="string", weight="bigint", seed="boolean")
    rows = [
        ("s", "x", 3, True),
        ("s", "y", 1, True),
        ("o", "y", 1, False),
        ("far", "z", 5, False),
    ]
    scores_df = graph.propagate_scores(
        create_df(spark, table, rows), iterations=2, damping=0.5
    )
    scores = dict(collect_sorted_rows(scores_df))
    # After one iteration, seed "s" scores 0.5 * (3/4 + 1/8) + 0.5 and node "o" scores 0.5 * 1/8.
    assert scores == pytest.approx(
        {"x": 0.9375 * 3 / 4, "y": 0.9375 / 4 + 0.0625, "z": 0}
    )
