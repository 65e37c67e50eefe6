"""Group documents into connected components, given an edge list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.tasks import map_batches
from cardwarden.operators.graph import connected_components
from cardwarden.operators.joins import lookup_join
from cardwarden.storage.scratch import materialize, write_measured

EDGE_SCHEMA = "doc_id bigint, other bigint"


def find_connected_components(
    edges_df: DataFrame, links_at_once: int = 2**20
) -> DataFrame:
    """Return each vertex as ``doc_id``, with the minimum id in its component as ``least``.

    ``edges_df`` must match ``EDGE_SCHEMA``. Tasks first contract each chunk of ``links_at_once``
    edges to star graphs. This resolves most components locally, so the iterative distributed
    algorithm only has to merge stars that share a document.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack((buffer, [ids.to_numpy() for ids in batch.columns]))
            while buffer.shape[1] >= links_at_once:
                yield edges_to_batch(contract_to_stars(buffer[:, :links_at_once]))
                buffer = buffer[:, links_at_once:]
        yield edges_to_batch(contract_to_stars(buffer))

    edges_df, metrics = write_measured(edges_df, count=F.count("*"))
    coalesced_df = edges_df.coalesce(metrics["count"] // links_at_once + 1)
    stars_df = materialize(map_batches(coalesced_df, contract_partition, EDGE_SCHEMA))
    components_df = connected_components(
        stars_df.selectExpr("other AS node", "doc_id AS link")
    )
    min_ids_df = components_df.groupBy("component").agg(F.min("node").alias("least"))
    roots_df = lookup_join(components_df, min_ids_df, "component").selectExpr(
        "node AS other", "least"
    )
    labelled_df = lookup_join(stars_df, roots_df, "other", "left")
    return labelled_df.selectExpr("doc_id", "nvl(least, other) AS least").distinct()


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a 2 x N edge array to two rows: each distinct id and its component's minimum id."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    while not np.array_equal(*roots[endpoints]):
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return np.stack((ids, ids[roots]))


def edges_to_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(edges), ["doc_id", "other"])
