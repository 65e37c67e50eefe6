"""Exact verification step of a similarity join: turn candidate buckets into verified edges.

Buckets can be heavily skewed (one may hold a third of all documents), so their members are never
self-joined. Instead, each document is compared with one *hub*, the most representative member of
its buckets. This groups documents into *cohorts* by hub and by whether they matched it. Edges
within a matched (``linked``) cohort add no connectivity and are skipped. All other documents that
share a bucket are compared block by block, and each task emits only a spanning forest of its
edges. When all edges are requested, every cohort is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.arrays import distinct, offsets_to_segment_ids, unpack_lists
from cardwarden.llm.link_groups import EDGE_SCHEMA, edges_to_batch, contract_to_stars
from cardwarden.llm.tasks import map_batches
from cardwarden.operators.joins import lookup_join
from cardwarden.storage.scratch import materialize

_BLOCK_ELEMENTS = 2**17
_MATRIX_COLUMNS = 4096


def is_similar(n_shared, size, other_size, threshold: Fraction):
    """Check the Jaccard threshold in integer arithmetic, on Spark columns or NumPy arrays."""
    return (
        n_shared * threshold.denominator
        >= (size + other_size - n_shared) * threshold.numerator
    )


def find_spanning_edges(
    buckets: DataFrame, sets: DataFrame, threshold: Fraction, docs_per_block: int
) -> DataFrame:
    """Return (``doc_id``, ``other``) edges that connect all similar sets sharing a bucket.

    ``buckets`` has the columns ``doc_id``, ``bucket`` and ``typical``, a representativeness score
    that affects only performance. ``sets`` has ``doc_id``, ``size`` and ``elements``.
    """
    assignments = materialize(_assign_cohorts(buckets, sets, threshold))
    hub_edges = assignments.where("cohort.linked").selectExpr(
        "doc_id", "cohort.hub AS other"
    )

    def compare_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                contract_to_stars(
                    _find_similar_pairs(
                        _SetBlock.of(left), _SetBlock.of(right), threshold
                    )
                )
                for left, right in zip(batch["members"], batch["other_members"])
            ]
            yield edges_to_batch(contract_to_stars(np.hstack(edges)))

    block_pairs = _build_block_pairs(assignments, sets, docs_per_block)
    return hub_edges.union(map_batches(block_pairs, compare_blocks, EDGE_SCHEMA))


def find_all_edges(
    buckets: DataFrame, sets: DataFrame, threshold: Fraction, docs_per_block: int
) -> DataFrame:
    """Like ``find_spanning_edges``, but return every edge once, with ``n_shared`` and ``similarity``.

    Edges point from the larger ID to the smaller. Each document belongs to one block, and each
    pair of blocks is compared at most once, so sharing several buckets never duplicates an edge.
    """

    def compare_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["members"], batch["other_members"]):
                yield _score_similar_pairs(
                    _SetBlock.of(left), _SetBlock.of(right), threshold
                )

    unlinked_cohort = F.col("cohort").withField("linked", F.lit(False))
    assignments = materialize(
        _assign_cohorts(buckets, sets, threshold).withColumn("cohort", unlinked_cohort)
    )
    schema = f"{EDGE_SCHEMA}, n_shared bigint, similarity double"
    return map_batches(
        _build_block_pairs(assignments, sets, docs_per_block), compare_blocks, schema
    )


def _assign_cohorts(
    buckets: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``size``, ``buckets`` and ``cohort`` of each document that shares a bucket."""
    bucket_leaders = buckets.groupBy("bucket").agg(
        F.max(F.struct("typical", "doc_id")).alias("leader"),
        F.count("*").alias("members"),
    )
    doc_hubs = (
        lookup_join(buckets, bucket_leaders.where("members > 1"), "bucket")
        .groupBy("doc_id")
        .agg(
            F.max("leader").doc_id.alias("hub"),
            F.collect_set("bucket").alias("buckets"),
        )
    )
    hub_sets = sets.selectExpr(
        "doc_id AS hub", "size AS hub_size", "elements AS hub_elements"
    )
    n_shared = F.size(F.array_intersect("elements", "hub_elements")).cast("bigint")
    is_linked = is_similar(n_shared, F.col("size"), F.col("hub_size"), threshold).alias(
        "linked"
    )
    return lookup_join(lookup_join(sets, doc_hubs, "doc_id"), hub_sets, "hub").select(
        "doc_id", "size", "buckets", F.struct("hub", is_linked).alias("cohort")
    )


def _build_block_pairs(
    assignments: DataFrame, sets: DataFrame, docs_per_block: int
) -> DataFrame:
    """Return ``members`` and ``other_members`` for each block pair that may contain a new edge."""
    block_count_sql = (
        f"greatest(count(*) / {docs_per_block}, sum(size) / {_BLOCK_ELEMENTS})"
    )
    cohorts = assignments.groupBy("cohort").agg(
        F.sum("size").alias("weight"),
        F.expr(f"int(least(ceil({block_count_sql}), count(*))) AS blocks"),
    )
    assignments = materialize(lookup_join(assignments, cohorts, "cohort"))
    bucket_cohorts = assignments.selectExpr(
        "explode(buckets) AS bucket", "struct(weight, cohort, blocks) AS a"
    )
    bucket_cohorts = bucket_cohorts.distinct()
    # Put the smaller cohort first, because only its blocks are shuffled once per pair.
    cohort_pairs = materialize(
        bucket_cohorts.join(bucket_cohorts.withColumnRenamed("a", "b"), "bucket")
        .where("a < b OR (a = b AND NOT a.cohort.linked)")
        .select("a", "b")
        .distinct()
    )
    block_pairs = (
        cohort_pairs.selectExpr("*", "explode(sequence(0, a.blocks - 1)) AS block")
        .selectExpr(
            "*", "explode(sequence(IF(a = b, block, 0), b.blocks - 1)) AS other_block"
        )
        .selectExpr("a.cohort", "block", "b.cohort AS other_cohort", "other_block")
    )
    paired_cohorts = cohort_pairs.selectExpr(
        "explode(array(a.cohort, b.cohort)) AS cohort"
    ).distinct()
    members = lookup_join(assignments, paired_cohorts, "cohort").selectExpr(
        "doc_id", "cohort", "int(pmod(xxhash64(doc_id), blocks)) AS block"
    )
    blocks = (
        lookup_join(sets, members, "doc_id")
        .groupBy("cohort", "block")
        .agg(F.collect_list(F.struct("doc_id", "elements")).alias("members"))
    )
    other_blocks = blocks.toDF("other_cohort", "other_block", "other_members")
    block_pairs = lookup_join(block_pairs, blocks, ["cohort", "block"])
    return lookup_join(
        block_pairs, other_blocks, ["other_cohort", "other_block"]
    ).select("members", "other_members")


@dataclass(frozen=True)
class _SetBlock:
    doc_ids: np.ndarray
    elements: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, members: pa.ListScalar) -> _SetBlock:
        doc_ids, sets = members.values.flatten()
        elements, offsets = unpack_lists(sets)
        return cls(doc_ids.to_numpy(), elements.to_numpy(), offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        """Return the set-by-element incidence matrix for the sorted elements in ``columns``."""
        column_indices = np.minimum(
            columns.searchsorted(self.elements), len(columns) - 1
        )
        is_match = columns[column_indices] == self.elements
        matrix = np.zeros((len(self.doc_ids), len(columns)), np.float32)
        matrix[
            offsets_to_segment_ids(self.offsets)[is_match], column_indices[is_match]
        ] = 1
        return matrix


def _intersection_sizes(left: _SetBlock, right: _SetBlock) -> np.ndarray:
    """Compute pairwise intersection sizes of two blocks by multiplying their incidence matrices."""
    common_elements = np.intersect1d(
        distinct(left.elements), distinct(right.elements), assume_unique=True
    )
    shared_counts = np.zeros((len(left.doc_ids), len(right.doc_ids)), np.int64)
    for start in range(0, len(common_elements), _MATRIX_COLUMNS):
        columns = common_elements[start : start + _MATRIX_COLUMNS]
        shared_counts += (left.incidence(columns) @ right.incidence(columns).T).astype(
            np.int64
        )
    return shared_counts


def _find_similar_pairs(
    left: _SetBlock, right: _SetBlock, threshold: Fraction
) -> np.ndarray:
    """Return the document IDs of similar pairs as an array of shape (2, n)."""
    shared_counts = _intersection_sizes(left, right)
    rows, columns = is_similar(
        shared_counts, left.sizes[:, None], right.sizes, threshold
    ).nonzero()
    return np.stack((left.doc_ids[rows], right.doc_ids[columns]))


def _score_similar_pairs(
    left: _SetBlock, right: _SetBlock, threshold: Fraction
) -> pa.RecordBatch:
    shared_counts = _intersection_sizes(left, right)
    similar_mask = is_similar(
        shared_counts, left.sizes[:, None], right.sizes, threshold
    )
    # When a block is compared with itself, drop mirrored pairs and self-matches.
    if left.doc_ids.min() == right.doc_ids.min():
        similar_mask &= left.doc_ids[:, None] > right.doc_ids
    rows, columns = similar_mask.nonzero()
    endpoints = np.stack((left.doc_ids[rows], right.doc_ids[columns]))
    n_shared = shared_counts[rows, columns]
    return pa.record_batch(
        {
            "doc_id": endpoints.max(axis=0),
            "other": endpoints.min(axis=0),
            "n_shared": n_shared,
            "similarity": n_shared
            / (left.sizes[rows] + right.sizes[columns] - n_shared),
        }
    )
