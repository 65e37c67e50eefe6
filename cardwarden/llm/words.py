"""Vectorized splitting, hashing and span removal on the UTF-8 bytes of text batches."""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from cardwarden.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_lists,
    runs,
    salt_hashes,
)

# Spans removed from a text, as zero-based code point offsets; the end is exclusive.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
# Longer words are rare enough to be hashed individually.
_MAX_VECTORIZED_WORD_BYTES = 40


def byte_class(pattern: bytes) -> bytes:
    """Build a ``TextBatch.marks`` lookup table of the bytes matching a single-character regex."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, and all non-ASCII characters.
WORD_CHARACTERS = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
ASCII_LETTERS = byte_class(rb"[A-Za-z]")


@dataclass(frozen=True)
class TextBatch:
    """Texts in one contiguous buffer: text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Create a batch from an Arrow array, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def strings(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers)

    def lowered(self) -> TextBatch:
        """Lowercase ASCII letters only, which preserves byte offsets."""
        return TextBatch(self.raw.lower(), self.offsets)

    def marks(self, lookup_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def letter_marks(self) -> np.ndarray:
        """Return a mask of the bytes that belong to a Unicode letter or combining mark."""
        mask = self.marks(ASCII_LETTERS).copy()
        data = self.data
        non_ascii = np.flatnonzero(data >= 0x80)
        decoded = data[non_ascii].tobytes().decode(errors="surrogateescape")
        code_points = np.frombuffer(
            decoded.encode("utf-32-le", "surrogatepass"), np.uint32
        )
        unique_code_points, inverse = np.unique(code_points, return_inverse=True)
        characters = [chr(code_point) for code_point in unique_code_points]
        is_letter = np.array(
            [unicodedata.category(c)[0] in "LM" for c in characters], bool
        )
        byte_widths = np.array(
            [len(c.encode(errors="surrogateescape")) for c in characters], int
        )
        mask[non_ascii] = np.repeat(is_letter[inverse], byte_widths[inverse])
        return mask

    def words(self, mask: np.ndarray | bytes) -> WordRanges:
        """Return the maximal runs of bytes selected by a boolean mask or a ``byte_class``."""
        starts, ends = runs(
            self.marks(mask) if isinstance(mask, bytes) else mask, self.offsets
        )
        return WordRanges(self.raw, starts, ends, np.searchsorted(starts, self.offsets))

    def split_before(self, mask: np.ndarray) -> tuple[TextBatch, np.ndarray]:
        """Split before each selected byte; return the chunks and each text's offset into them."""
        is_boundary = np.append(mask, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return TextBatch(self.raw, boundaries), np.searchsorted(
            boundaries, self.offsets
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        """Remove the given byte ranges, which must be sorted and each lie within one text."""
        retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(self.raw)])
        removed_bytes = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return TextBatch(
            b"".join(self.raw[start:end] for start, end in retained_ranges),
            self.offsets - removed_bytes,
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Convert sorted byte ranges, each within one text, to per-text ``SPANS_TYPE`` values."""
        continuation_positions = np.flatnonzero(self.data & 0xC0 == 0x80)
        offsets = np.searchsorted(starts, self.offsets)
        text_starts, starts, ends = (
            byte_positions - np.searchsorted(continuation_positions, byte_positions)
            for byte_positions in (
                self.offsets[offsets_to_segment_ids(offsets)],
                starts,
                ends,
            )
        )
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return pack_lists(spans, offsets)


@dataclass(frozen=True)
class WordRanges:
    """Sorted byte ranges of words in ``raw``; those of text ``i`` start at index ``offsets[i]``."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_byte_ranges(self.raw, self.starts, self.ends)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        bounds = np.append(np.column_stack((self.starts, self.ends)), len(self.raw))
        words_and_separators = TextBatch(self.raw, bounds).strings()
        dict_encoded = words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).dictionary_encode()
        return dict_encoded.dictionary, dict_encoded.indices.to_numpy()


def hash_byte_ranges(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        salt_hashes(
            mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]),
            lengths,
        )
    )
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_WORD_BYTES, 8):
        remaining = lengths[active] - offset
        next_blocks = (
            uint64_view[starts[active] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ next_blocks)
        active = active[remaining > 8]
    for index in active:
        hashes[index] = xxhash.xxh3_64_intdigest(raw[starts[index] : ends[index]])
    return hashes


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute an order-sensitive polynomial rolling hash of each ``hashes[start:end]``."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA_INVERSE))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
