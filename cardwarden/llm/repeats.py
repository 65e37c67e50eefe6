"""Find the few duplicate hashes among the very large number that a corpus produces.

Most hashes are unique, and shuffling one row per hash would move several times the corpus size.
Instead, each task sorts its hashes and shuffles each hash range as one packed block, at about
eight bytes per (hash, document ID) pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.tasks import (
    map_batches,
    estimate_partition_count,
    slice_batches,
    repartition_if_small,
)
from cardwarden.llm.words import TextBatch

# Returns the distinct hashes of each text and the row index that each hash came from.
Hasher = Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]
# Maps document IDs to a boolean mask selecting the documents that need to be hashed.
IdFilter = Callable[[np.ndarray], np.ndarray]

_SORT_BUFFER_SIZE = 2**20
_SCREEN_BITS_PER_ID, _MOST_SCREEN_BITS = 16, 2**27


def find_repeated_hashes(
    docs: DataFrame, hasher: Hasher, text_bytes_per_range: int
) -> DataFrame:
    """Return every (``doc_id``, ``hash``) pair whose hash occurs in more than one row of ``docs``.

    Each task holds the hashes of about ``text_bytes_per_range`` of text at a time. This bound
    holds under skew, even for a hash found in a third of all documents: only its first two
    occurrences in a sorted run go to its range. The rest are known duplicates and are
    distributed round-robin across all ranges.
    """
    return _shuffle_by_hash_range(
        docs, hasher, text_bytes_per_range, _build_hash_blocks, _find_repeats_in_blocks
    )


def find_non_first_occurrences(
    docs: DataFrame,
    hasher: Hasher,
    text_bytes_per_range: int,
    id_filter: IdFilter | None = None,
) -> DataFrame:
    """Return every (``doc_id``, ``hash``) pair whose hash also occurs in a row with a smaller ID.

    Task memory is bounded as in ``find_repeated_hashes``: within a sorted run, only a hash's
    minimum ID goes to its range. Duplicate IDs may produce duplicate pairs. Rows rejected by
    ``id_filter`` are skipped.
    """
    return _shuffle_by_hash_range(
        docs,
        hasher,
        text_bytes_per_range,
        _build_min_id_blocks,
        _find_non_first_in_blocks,
        id_filter,
    )


def build_id_filter(ids: DataFrame) -> IdFilter:
    """Build a bounded-size bitmap filter matching every ``doc_id``, with possible false positives."""
    n_bits = min(_SCREEN_BITS_PER_ID * ids.count(), _MOST_SCREEN_BITS) + 1
    bit_positions = ids.select(F.pmod("doc_id", F.lit(n_bits)).alias("place"))
    cells = bit_positions.groupBy(F.expr("place DIV 64").alias("cell"))
    cells = cells.agg(
        F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(n_bits // 64 + 1, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    broadcast_bitmap = ids.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(doc_ids: np.ndarray) -> np.ndarray:
        cell, bit = np.divmod(doc_ids % n_bits, 64)
        return (broadcast_bitmap.value[cell] >> bit) & 1 == 1

    return might_contain


def _shuffle_by_hash_range(
    docs: DataFrame,
    hasher: Hasher,
    text_bytes_per_range: int,
    build_blocks: Callable,
    find_duplicates: Callable,
    id_filter: IdFilter | None = None,
) -> DataFrame:
    range_count = estimate_partition_count(docs, text_bytes_per_range)

    def emit_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if id_filter:
            batches = (
                batch.filter(id_filter(batch["doc_id"].to_numpy())) for batch in batches
            )
        for hashes, doc_ids in _buffer_hashes(batches, hasher):
            yield build_blocks(hashes, doc_ids, range_count)

    docs_with_id = docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    blocks = map_batches(
        repartition_if_small(docs_with_id),
        emit_blocks,
        "hash_range int, unsure binary, evident binary",
    )
    return blocks.groupBy("hash_range").applyInArrow(
        find_duplicates, "doc_id bigint, hash bigint"
    )


def _buffer_hashes(
    batches: Iterable[pa.RecordBatch], hasher: Hasher
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    hashes, doc_ids = [], []
    for batch in slice_batches(batches, "text"):
        batch_hashes, rows = hasher(TextBatch.of(batch["text"]))
        hashes.append(batch_hashes)
        doc_ids.append(batch["doc_id"].to_numpy()[rows])
        if sum(map(len, hashes)) >= _SORT_BUFFER_SIZE:
            yield np.concatenate(hashes), np.concatenate(doc_ids)
            hashes, doc_ids = [], []
    if hashes:
        yield np.concatenate(hashes), np.concatenate(doc_ids)


def _build_hash_blocks(
    hashes: np.ndarray, doc_ids: np.ndarray, range_count: int
) -> pa.RecordBatch:
    order = np.argsort(hashes)
    hashes, doc_ids = hashes[order], doc_ids[order]
    is_known_duplicate = np.zeros(len(hashes), bool)
    is_known_duplicate[2:] = hashes[2:] == hashes[:-2]
    return _partition_by_hash_range(
        hashes,
        doc_ids,
        np.flatnonzero(~is_known_duplicate),
        np.flatnonzero(is_known_duplicate),
        range_count,
    )


def _build_min_id_blocks(
    hashes: np.ndarray, doc_ids: np.ndarray, range_count: int
) -> pa.RecordBatch:
    hashes, doc_ids, is_duplicate = _sort_and_flag_duplicates(hashes, doc_ids)
    min_id_indices = np.flatnonzero(~is_duplicate)
    min_id_indices = min_id_indices[
        np.unique(hashes[min_id_indices], return_index=True)[1]
    ]
    return _partition_by_hash_range(
        hashes, doc_ids, min_id_indices, np.flatnonzero(is_duplicate), range_count
    )


def _sort_and_flag_duplicates(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort hashes and IDs by hash, and flag entries whose hash also occurs with a smaller ID."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    doc_ids = doc_ids[order].view(np.int64)
    is_group_start = np.ones(len(hashes), bool)
    is_group_start[1:] = hashes[1:] != hashes[:-1]
    min_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))
    return hashes, doc_ids, doc_ids > min_ids[is_group_start.cumsum() - 1]


def _partition_by_hash_range(
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    candidate_indices: np.ndarray,
    duplicate_indices: np.ndarray,
    range_count: int,
) -> pa.RecordBatch:
    range_ids = ((hashes[candidate_indices] >> 32) * range_count) >> 32
    bounds = np.searchsorted(range_ids, np.arange(range_count + 1, dtype=np.uint64))
    blocks = [
        (
            range_id,
            _encode_block(hashes[candidates], doc_ids[candidates]),
            _encode_block(hashes[duplicates], doc_ids[duplicates]),
        )
        for range_id, candidates in enumerate(np.split(candidate_indices, bounds[1:-1]))
        for duplicates in [duplicate_indices[range_id::range_count]]
        if len(candidates) or len(duplicates)
    ]
    fields = [
        ("hash_range", pa.int32()),
        ("unsure", pa.binary()),
        ("evident", pa.binary()),
    ]
    return pa.RecordBatch.from_struct_array(pa.array(blocks, pa.struct(fields)))


def _find_repeats_in_blocks(blocks: pa.Table) -> pa.Table:
    hashes, doc_ids = _decode_blocks(blocks["unsure"])
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    is_repeated = np.zeros(len(order), bool)
    is_repeated[1:] = sorted_hashes[1:] == sorted_hashes[:-1]
    is_repeated[:-1] |= is_repeated[1:]
    repeated_indices = order[is_repeated]
    return _append_known_duplicates(
        hashes[repeated_indices], doc_ids[repeated_indices], blocks
    )


def _find_non_first_in_blocks(blocks: pa.Table) -> pa.Table:
    hashes, doc_ids, is_duplicate = _sort_and_flag_duplicates(
        *_decode_blocks(blocks["unsure"])
    )
    return _append_known_duplicates(
        hashes[is_duplicate], doc_ids[is_duplicate].view(np.uint64), blocks
    )


def _append_known_duplicates(
    hashes: np.ndarray, doc_ids: np.ndarray, blocks: pa.Table
) -> pa.Table:
    duplicate_hashes, duplicate_ids = _decode_blocks(blocks["evident"])
    return pa.table(
        {
            "doc_id": np.concatenate((doc_ids, duplicate_ids)).view(np.int64),
            "hash": np.concatenate((hashes, duplicate_hashes)).view(np.int64),
        }
    )


def _encode_block(hashes: np.ndarray, doc_ids: np.ndarray) -> bytes:
    """Delta-encode sorted hashes and byte-shuffle them with the IDs so the high bytes compress."""
    deltas = hashes.copy()
    deltas[1:] -= hashes[:-1]
    return np.column_stack((deltas, doc_ids.view(np.uint64))).view(np.uint8).T.tobytes()


def _decode_blocks(blocks: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    pairs = [
        np.ascontiguousarray(np.frombuffer(block, np.uint8).reshape(16, -1).T).view(
            np.uint64
        )
        for block in blocks.to_pylist()
    ]
    hashes = np.concatenate([np.cumsum(block[:, 0]) for block in pairs])
    return hashes, np.concatenate([block[:, 1] for block in pairs])
