"""Graph algorithms over ``memberships``, a bipartite edge list of ``node`` and ``link`` pairs.

Nodes that share a link are neighbours, but node pairs are never enumerated, so the cost of a
high-degree link is linear in its rows. Each iteration is materialized, which truncates the
lineage and lets a job survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sizes import get_shuffle_partitions
from cardwarden.storage.scratch import materialize, write_measured

# A key is salted if it has more than 1 / _SLICES_PER_PARTITION of an average partition's rows.
_SLICES_PER_PARTITION = 8
# Minimum rows per partition, since adaptive query execution doesn't coalesce cached partitions.
_LEAST_PARTITION_ROWS = 20_000


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return the connected ``component`` id of each ``node`` that has a neighbour.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes merge into the
    neighbour with the lowest hash until no edges remain. The graph shrinks by a constant factor
    per iteration, so the number of iterations is logarithmic even for one long chain.
    """
    centres = memberships.groupBy("link").agg(
        F.min("node").alias("b"), F.count("*").alias("n")
    )
    star_edges = lookup_join(memberships, centres.where("n > 1"), "link").selectExpr(
        "node AS a", "b"
    )
    edges, num_edges = _materialize_edges(star_edges)
    merges = []
    while num_edges:
        merges.append(materialize(_find_merge_targets(edges, seed=len(merges))))
        for endpoint in ("a", "b"):
            edges = _relabel_components(edges, endpoint, merges[-1])
        edges, num_edges = _materialize_edges(edges)

    components = merges.pop() if merges else edges.toDF("node", "component")
    for previous_merge in reversed(merges):
        components = _relabel_components(previous_merge, "component", components)
    return components


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``hops`` for each ``node`` reachable from ``sources``.

    Ties are broken by the smallest source. Nodes and links both become vertices, prefixed with
    'n' and 'l' respectively, and distances are relaxed along arcs until convergence. Arcs along
    an unbranched chain double in length on every iteration (pointer jumping), so a chain of
    n hops takes about log n iterations.
    """
    sources = sources.select("node").distinct()
    arcs, metrics = write_measured(
        _build_unit_arcs(memberships, sources), arcs=F.count("*")
    )
    labels = sources.selectExpr(
        "'n' || node AS vertex", "struct(0L AS distance, node AS source) AS label"
    )
    labels, improved = _relax_labels(labels, arcs)
    arcs_extended = True
    while improved:
        if arcs_extended:
            arcs, arcs_extended = _double_arcs(arcs, longest=metrics["arcs"])
        labels, improved = _relax_labels(labels, arcs)
    return labels.where("startswith(vertex, 'n')").selectExpr(
        "substring(vertex, 2) AS node",
        "int(label.distance DIV 2) AS hops",
        "label.source",
    )


def propagate_scores(
    memberships: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each ``link``'s ``score`` propagated from the seed nodes, as in personalised PageRank.

    Memberships must be unique and have a ``weight`` and the node's boolean ``seed`` flag. Seeds
    start with a score of 1. In each iteration, nodes distribute their score to their links by
    weight, and links distribute it back to their nodes. Node scores are then multiplied by
    ``damping``, and each seed gains ``1 - damping``. Link scores therefore always sum to the
    number of seeds.

    Memberships are partitioned once by node and once by link; after that only scores are shuffled.
    """
    weights, metrics = write_measured(memberships, size=F.count("*"))
    num_partitions = min(
        metrics["size"] // _LEAST_PARTITION_ROWS + 1, get_shuffle_partitions(weights)
    )
    normalized = _with_normalized_weights(
        weights, metrics["size"] // (_SLICES_PER_PARTITION * num_partitions) + 1
    )
    by_node, by_link = (
        _partition_and_cache(normalized, key, num_partitions)
        for key in ("node", "link")
    )
    initial_score_sql = "sum(IF(seed, node_share, 0))"
    link_score_sql = "sum(score * node_share)"
    node_score_sql = (
        f"{damping}D * sum(score * link_share) + IF(any(seed), 1 - {damping}D, 0)"
    )
    try:
        link_scores = materialize(_scores(normalized, "link", initial_score_sql))
        for _ in range(iterations - 1):
            node_scores = _scores(
                by_link.join(link_scores, ["link", "salt"]), "node", node_score_sql
            )
            link_scores = materialize(
                _scores(
                    by_node.join(node_scores, ["node", "salt"]), "link", link_score_sql
                )
            )
    finally:
        by_node.unpersist()
        by_link.unpersist()
    return link_scores.where("salt = 0").drop("salt")


def _with_normalized_weights(weights: DataFrame, rows_per_salt: int) -> DataFrame:
    """Add each membership's normalized weight and salt count, both per node and per link."""
    normalized = weights
    for key in ("node", "link"):
        num_salts = F.expr(f"int(ceil(count(*) / {rows_per_salt})) AS {key}_salts")
        totals = weights.groupBy(key).agg(F.sum("weight").alias("_total"), num_salts)
        normalized = lookup_join(normalized, totals, key)
        normalized = normalized.selectExpr(
            "* EXCEPT (_total)", f"weight / _total AS {key}_share"
        )
    return materialize(normalized)


def _partition_and_cache(
    memberships: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Partition, sort and cache the memberships for joins on ``key``, salting hot keys."""
    salted = memberships.withColumn(
        "salt", F.expr(f"pmod(hash(node, link), {key}_salts)")
    )
    return (
        salted.repartition(num_partitions, key, "salt")
        .sortWithinPartitions(key, "salt")
        .persist()
    )


def _scores(memberships: DataFrame, key: str, score_sql: str) -> DataFrame:
    """Aggregate the ``score`` per node or link, replicated once per salt."""
    scores = memberships.groupBy(key, f"{key}_salts").agg(
        F.expr(score_sql).alias("score")
    )
    replicated = scores.selectExpr(
        key, "score", f"explode(sequence(0, {key}_salts - 1)) AS salt"
    )
    # Force a sort-merge join: the cached memberships look deceptively small and must not be broadcast.
    return replicated.hint("merge")


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    materialized, metrics = write_measured(
        canonical_edges.distinct(), edges=F.count("*")
    )
    return materialized, metrics["edges"]


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component`` by following the lowest-hash neighbour for two steps."""
    min_endpoint_sql = f"least(struct(xxhash64({seed}, a), a AS id), struct(xxhash64({seed}, b), b AS id))"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint_sql} AS lower"
    )
    targets = endpoints.groupBy("node").agg(F.expr("min(lower).id AS component"))
    return _relabel_components(targets, "component", targets)


def _relabel_components(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = lookup_join(rows, merges.toDF(column, "_merged"), column, "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).select(rows.columns)


def _build_unit_arcs(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Build arcs of length 1 from each ``vertex`` to each neighbouring ``end``.

    ``last_step`` is the vertex preceding ``end``. For a non-source vertex of degree 2,
    ``continues`` is its other neighbour, from which a path must arrive to continue along this arc.
    """
    shared_links = memberships.groupBy("link").count().where("count > 1")
    edges = lookup_join(memberships, shared_links, "link", "left_semi")
    edges = lookup_join(
        edges, sources.withColumn("is_source", F.lit(True)), "node", "left"
    )
    arcs = edges.selectExpr(
        "inline(array(struct('n' || node AS vertex, 'l' || link AS end, is_source),"
        " struct('l' || link AS vertex, 'n' || node AS end, false AS is_source)))"
    )
    chain_vertices = (
        arcs.where("is_source IS NOT TRUE")
        .groupBy("vertex")
        .agg(
            F.count("*").alias("degree"),
            F.min("end").alias("one"),
            F.max("end").alias("other"),
        )
        .where("degree = 2")
    )
    return lookup_join(arcs, chain_vertices, "vertex", "left").selectExpr(
        "vertex",
        "IF(end = one, other, one) AS continues",
        "end",
        "vertex AS last_step",
        "1L AS length",
    )


def _double_arcs(arcs: DataFrame, longest: int) -> tuple[DataFrame, bool]:
    """Extend each arc with its successor, dropping any over ``longest`` (only possible in a cycle)."""
    successors = arcs.where("continues IS NOT NULL").selectExpr(
        "vertex AS end",
        "continues AS last_step",
        "struct(end, last_step, length) AS next",
    )
    extended = lookup_join(arcs, successors, ["end", "last_step"], "left").selectExpr(
        "vertex",
        "continues",
        "nvl(next.end, end) AS end",
        "nvl(next.last_step, last_step) AS last_step",
        "length + nvl(next.length, 0) AS length",
        "next IS NOT NULL AS grew",
    )
    materialized, metrics = write_measured(
        extended.where(f"length <= {longest}"), grown=F.count_if("grew")
    )
    return materialized, metrics["grown"] > 0


def _relax_labels(labels: DataFrame, arcs: DataFrame) -> tuple[DataFrame, bool]:
    """Update each vertex to the minimum of its current label and those reached through its arcs."""
    candidate_labels = lookup_join(
        arcs, labels.selectExpr("vertex AS end", "label"), "end"
    ).selectExpr(
        "vertex", "struct(label.distance + length AS distance, label.source) AS label"
    )
    current_labels = labels.selectExpr("vertex", "label", "label AS own")
    best_labels = (
        current_labels.unionByName(candidate_labels, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(F.min("label").alias("label"), F.min("own").alias("own"))
        .selectExpr("vertex", "label", "label IS DISTINCT FROM own AS better")
    )
    materialized, metrics = write_measured(best_labels, improved=F.count_if("better"))
    return materialized, metrics["improved"] > 0
