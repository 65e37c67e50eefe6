"""Pack documents into training sequences, splitting only those longer than one sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_bytes,
    concat_ranges,
)
from cardwarden.llm.tasks import (
    MEGABYTE,
    Columns,
    annotate,
    map_batches,
    estimate_partition_count,
    slice_batches,
)
from cardwarden.llm.tokenizing import Encoder
from cardwarden.llm.words import TextBatch

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint"
# A packer's wasted space is roughly the square root of its piece count; this size keeps it near 0.2%.
_TEXT_BYTES_PER_PACKER = 64 * MEGABYTE
_SEQUENCES_PER_PACKER = 2**36


class BestFitPacker:
    """Online bounded-space best-fit bin packing (Csirik and Johnson, 2001).

    Each item goes to the open bin with the tightest fit. If it fits in none and the ``open_bins``
    limit is reached, the fullest bin is closed and a new one is opened. Bit ``n`` of a bitmask
    is set when some open bin has ``n`` free slots, so both lookups are a lowest-set-bit search.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._spare_bins = open_bins
        self._bins_by_space: list[list[int]] = [[] for _ in range(capacity)]
        self._spaces = 0
        self.bins_used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin ID and the item's offset within it."""
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if not self._spare_bins:
                self._take(_lowest_set_bit(self._spaces))
            bin_id = self.bins_used
            free_space = self._capacity
            self.bins_used += 1
        if remaining := free_space - length:
            self._bins_by_space[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self._spare_bins -= 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._spare_bins += 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 1024,
    open_bins: int = 1024,
    packers: int | None = None,
) -> DataFrame:
    """Tokenize ``text`` and pack it into sequences, returning one row per document piece.

    A document longer than ``capacity`` tokens is split into full-length pieces; only the first
    may be shorter. The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (within
    the document), ``length``, ``token_ids`` (little-endian uint32), ``sequence_id`` and
    ``offset``. The pieces of a sequence are contiguous, starting at offset 0.

    Pieces are hash-partitioned across independent ``packers``, one per task. Each packer receives
    short pieces in descending length order, and each long piece just before the short ones that
    would fill its bin. This packs about as tightly as a full sort by length but needs few open
    bins. The sort is a total order, so task retries produce the same sequences.

    Null or empty text is encoded as just the end token ID. Null IDs, duplicate IDs and duplicate
    rows get no special handling. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    id_type = encoder.id_type

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        return _split_into_pieces(
            batch["doc_id"], *broadcast_encoder.value.encode(batch["text"]), capacity
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_bins)
        base_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PACKER
        for batch in slice_batches(batches, "ids", 4 * MEGABYTE):
            bin_ids, offsets = zip(
                *map(packer.place, batch["length"].to_numpy().tolist())
            )
            ids = TextBatch.of(batch["ids"])
            uint32_ids = pack_bytes(
                ids.data.view(id_type).astype("<u4"), ids.offsets // id_type.itemsize
            )
            yield (
                batch.drop_columns("ids")
                .append_column("token_ids", uint32_ids)
                .append_column(
                    "sequence_id", pa.array(base_sequence_id + np.array(bin_ids))
                )
                .append_column("offset", pa.array(offsets))
            )

    pieces = annotate(
        docs,
        tokenize_and_split,
        f"{_PIECE_SCHEMA}, ids binary",
        (),
        ["text", "doc_id"],
        4 * MEGABYTE,
    )
    sort_key = F.least("length", capacity - F.col("length"))
    packers = packers or estimate_partition_count(docs, _TEXT_BYTES_PER_PACKER)
    # Include the tokens in the partition key so that null doc_ids don't all land in one partition.
    partitioned = pieces.repartition(packers, "doc_id", "piece", "ids")
    sorted_pieces = partitioned.sortWithinPartitions(
        sort_key.desc(), F.desc("length"), "doc_id", "start", "ids"
    )
    return map_batches(
        sorted_pieces,
        pack_partition,
        f"{_PIECE_SCHEMA}, token_ids binary, sequence_id bigint, offset bigint",
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> Columns:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    rows = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = doc_lengths[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
    starts = np.maximum(ends - capacity, 0)
    return {
        "doc_id": doc_ids.take(rows),
        "piece": piece_indices,
        "start": starts,
        "length": ends - starts,
        "ids": pack_bytes(token_ids, lengths_to_offsets(ends - starts)),
    }


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
