"""Find near-duplicate document pairs and clusters with an exact Jaccard join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.llm.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from cardwarden.llm.link_groups import find_connected_components
from cardwarden.llm.partenum import BAND_COUNT, PartEnum
from cardwarden.llm.repeats import find_repeated_hashes
from cardwarden.llm.set_links import find_all_edges, is_similar, find_spanning_edges
from cardwarden.llm.tasks import MEGABYTE, Columns, annotate, column, releasing_shuffles
from cardwarden.llm.words import NOT_SPACE, TextBatch, hash_sequences
from cardwarden.operators.joins import lookup_join
from cardwarden.storage.scratch import materialize, materialize_and_clean_up

# This much text yields about a million signatures.
_TEXT_BYTES_PER_SIGNATURE_RANGE = 10 * MEGABYTE
_SUMMARY_SCHEMA = "size bigint, digest binary"


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    crowded_bucket: int = 64,
    block_documents: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's min id).

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Each document is represented
    by its set of ``shingle_words``-word shingles, or by a single shingle of all its words if it is
    shorter. Two documents share an edge if their Jaccard similarity is at least ``threshold``,
    and the edges define the connected components. The join is exact apart from collisions of
    the 64-bit shingle hashes.

    Identical sets are deduplicated first. Documents that share PartEnum signatures become
    candidates and are verified against their full sets. A signature found in more than
    ``crowded_bucket`` documents, e.g. from boilerplate, is not selective, so its bucket is split
    by its members' rarest shingles. Neither ``crowded_bucket`` nor ``block_documents`` affects
    the result.

    A text that is null or has no words has no shingles and no edges. Rows with a null id are
    excluded from the join and get a null component. Rows with the same id get the same
    component; if their texts differ, one is chosen deterministically to represent the id. Long
    texts are not truncated, other columns are ignored, and empty input yields an empty DataFrame.
    """
    spark = docs.sparkSession
    ratio = _to_fraction(threshold)
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")

    def build_components() -> DataFrame:
        summaries = materialize(
            _shingle_documents(docs, shingle_words, _SUMMARY_SCHEMA)
        )
        dedup_map = materialize(_with_representatives(summaries))
        buckets, sets = _generate_candidates(
            docs, dedup_map, shingle_words, ratio, crowded_bucket
        )
        return _assign_component_ids(
            summaries,
            dedup_map,
            find_spanning_edges(buckets, sets, ratio, block_documents),
        )

    with releasing_shuffles(spark):
        return materialize_and_clean_up(spark, build_components)


def jaccard_links(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    crowded_bucket: int = 64,
    block_documents: int = 512,
) -> DataFrame:
    """Return the edges behind ``jaccard_components``, from ``doc_id`` to a smaller ``other`` id.

    Documents with identical shingle sets form a group represented by its minimum id. Every other
    member has a single edge to that representative, with a ``similarity`` of 1. All edges between
    representatives are listed, and have a lower similarity. ``n_shared`` is the number of
    shingles the two documents have in common.

    A large cluster of distinct but similar texts produces a quadratic number of edges. If only
    the clusters are needed, ``jaccard_components`` avoids that cost. Edge cases are handled the
    same way: null ids and texts without words have no edges, and a duplicated id is represented
    by one of its texts.
    """
    spark = docs.sparkSession
    ratio = _to_fraction(threshold)
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")

    def build_edges() -> DataFrame:
        summaries = materialize(
            _shingle_documents(docs, shingle_words, _SUMMARY_SCHEMA)
        )
        dedup_map = materialize(_with_representatives(summaries))
        buckets, sets = _generate_candidates(
            docs, dedup_map, shingle_words, ratio, crowded_bucket
        )
        duplicate_edges = dedup_map.where("doc_id <> representative").selectExpr(
            "doc_id", "representative AS other", "size AS n_shared", "1D AS similarity"
        )
        return duplicate_edges.unionByName(
            find_all_edges(buckets, sets, ratio, block_documents)
        )

    with releasing_shuffles(spark):
        return materialize_and_clean_up(spark, build_edges)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs``, keeping the minimum id of each component from ``jaccard_components``.

    All columns are preserved. Among rows with the same id, the one whose text sorts last is
    kept. Rows with a null id and documents without words are all kept.
    """
    id_counts = (
        jaccard_components(docs, **options).groupBy("doc_id", "component_id").count()
    )
    duplicate_ids = materialize(id_counts.where("doc_id <> component_id OR count > 1"))
    repeated_root_ids = materialize(duplicate_ids.where("doc_id = component_id"))
    columns = [column(name) for name in docs.columns]
    deduped_roots = (
        docs.join(repeated_root_ids, "doc_id", "left_semi")
        .select(
            "doc_id", F.struct("text").alias("order"), F.struct(columns).alias("row")
        )
        .groupBy("doc_id")
        .agg(F.max_by("row", "order").alias("row"))
    )
    return (
        docs.join(duplicate_ids, "doc_id", "left_anti")
        .select(columns)
        .union(deduped_roots.select("row.*"))
    )


def shingle_sets(texts: TextBatch, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    words = texts.lowered().words(NOT_SPACE)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    shingles = hash_sequences(
        words.hashes(), starts, starts + np.repeat(widths, counts)
    )
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        yield distinct(shingles[start:end])


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def _shingle_documents(docs: DataFrame, shingle_words: int, schema: str) -> DataFrame:
    """Return ``doc_id`` plus whichever of ``size``, ``digest`` and ``elements`` are in ``schema``."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = list(shingle_sets(TextBatch.of(batch["text"]), shingle_words))
        return {
            "size": [len(elements) for elements in sets],
            "digest": [xxhash.xxh3_128_digest(elements.tobytes()) for elements in sets],
            "elements": [elements.view(np.int64) for elements in sets],
        }

    return annotate(docs, shingle_batch, schema, keep=["doc_id"])


def _with_representatives(summaries: DataFrame) -> DataFrame:
    """Map each id that has shingles to its ``representative``, the minimum id with the same set."""
    digests = (
        summaries.where("doc_id IS NOT NULL AND size > 0")
        .groupBy("doc_id")
        .agg(F.min(F.struct("digest", "size")).alias("chosen"))
        .select("doc_id", "chosen.*")
    )
    return lookup_join(
        digests,
        digests.groupBy("digest").agg(F.min("doc_id").alias("representative")),
        "digest",
    )


def _generate_candidates(
    docs: DataFrame,
    dedup_map: DataFrame,
    shingle_words: int,
    ratio: Fraction,
    crowded_bucket: int,
) -> tuple[DataFrame, DataFrame]:
    """Return candidate buckets and their members' shingle sets.

    Any two similar representatives are guaranteed to share a bucket.
    """
    representatives = dedup_map.where("doc_id = representative").select(
        "doc_id", "size", "digest"
    )
    spark, scheme = docs.sparkSession, PartEnum(ratio)
    buckets = materialize_and_clean_up(
        spark, lambda: _signature_buckets(docs, representatives, shingle_words, scheme)
    )
    candidates = materialize(representatives.join(buckets, "doc_id", "left_semi"))
    sets = materialize(_candidate_shingle_sets(candidates, docs, shingle_words))
    return (
        materialize(_split_oversized_buckets(buckets, sets, ratio, crowded_bucket)),
        sets,
    )


def _signature_buckets(
    docs: DataFrame, representatives: DataFrame, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    def compute_signatures(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        signatures = [
            scheme.signatures(elements)
            for elements in shingle_sets(texts, shingle_words)
        ]
        return np.concatenate(signatures), offsets_to_segment_ids(
            lengths_to_offsets([len(s) for s in signatures])
        )

    repeated_hashes = find_repeated_hashes(
        docs, compute_signatures, _TEXT_BYTES_PER_SIGNATURE_RANGE
    )
    shared_hashes = materialize(
        lookup_join(repeated_hashes, representatives.select("doc_id", "size"), "doc_id")
    )
    min_overlaps = F.lit([scheme.overlap(band) for band in range(BAND_COUNT)])
    banded_hashes = shared_hashes.withColumn(
        "band", F.pmod("hash", F.lit(BAND_COUNT)).cast("int")
    )
    return _prefix_filter_buckets(
        banded_hashes, F.col("shareable") >= min_overlaps[F.col("band")]
    )


def _candidate_shingle_sets(
    candidates: DataFrame, docs: DataFrame, shingle_words: int
) -> DataFrame:
    candidate_docs = docs.join(candidates.select("doc_id"), "doc_id", "left_semi")
    sets = _shingle_documents(
        candidate_docs,
        shingle_words,
        "digest binary, size bigint, elements array<bigint>",
    )
    matched_sets = sets.join(candidates, ["doc_id", "digest"], "left_semi")
    return matched_sets.dropDuplicates(["doc_id", "digest"]).drop("digest")


def _split_oversized_buckets(
    buckets: DataFrame, sets: DataFrame, threshold: Fraction, crowded_bucket: int
) -> DataFrame:
    """Replace oversized buckets with shingle buckets, such that similar members still share one."""
    is_oversized = F.col("holders") > crowded_bucket
    member_sets = sets.join(buckets.where(is_oversized), "doc_id", "left_semi")
    shingles = member_sets.selectExpr(
        "doc_id", "size", "0 AS band", "explode(elements) AS hash"
    )
    max_overlap = F.col("shareable")
    best_match_size = F.greatest("least_size", max_overlap)
    sub_buckets = _prefix_filter_buckets(
        shingles, is_similar(max_overlap, F.col("size"), best_match_size, threshold)
    )
    return buckets.where(~is_oversized).union(sub_buckets)


def _prefix_filter_buckets(hashes: DataFrame, prefix_condition: Column) -> DataFrame:
    """Bucket each document by the hashes that could be the rarest one it shares with a match.

    ``shareable`` is the number of a document's hashes in a band that are at least as frequent as
    a given hash, and ``prefix_condition`` tests whether that much overlap could produce an edge.
    Hashes that occur in exactly the same documents are merged into one bucket.
    """
    hash_stats = hashes.groupBy("hash").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("least_size"),
        F.bit_xor(F.xxhash64("doc_id")).alias("bucket"),
    )
    doc_buckets = (
        lookup_join(hashes, hash_stats.where("holders > 1"), "hash")
        .groupBy("doc_id", "size", "band", "holders", "least_size", "bucket")
        .count()
    )
    doc_band_window = Window.partitionBy("doc_id", "band")
    frequency_window = doc_band_window.orderBy(F.desc("holders"), "bucket")
    window_columns = {
        "shareable": F.sum("count").over(frequency_window),
        "typical": F.sum(F.expr("count * log(holders) / size")).over(doc_band_window),
    }
    prefix_buckets = doc_buckets.withColumns(window_columns).where(prefix_condition)
    return prefix_buckets.select("doc_id", "bucket", "holders", "typical")


def _assign_component_ids(
    summaries: DataFrame, dedup_map: DataFrame, edges: DataFrame
) -> DataFrame:
    components = find_connected_components(edges).withColumnRenamed(
        "doc_id", "representative"
    )
    labels = lookup_join(
        dedup_map.select("doc_id", "representative"),
        components,
        "representative",
        "left",
    )
    return lookup_join(summaries, labels, "doc_id", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(least, representative, doc_id) AS component_id",
    )
