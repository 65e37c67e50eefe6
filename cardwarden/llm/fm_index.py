"""An FM-index (Ferragina and Manzini, 2000) with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from cardwarden.llm.arrays import lengths_to_offsets, concat_ranges

# Left-padding value for patterns that are shorter than the others in a batch.
PADDING = -1


class FmIndex:
    """Index for finding patterns in a sequence of positive integers without scanning it.

    Stores the Burrows-Wheeler transform (BWT) of the sequence in a wavelet tree, along with a
    sampled suffix array containing only the positions that are multiples of ``sample_step``.
    """

    def __init__(self, sequence: np.ndarray, sample_step: int = 8) -> None:
        sequence = np.append(sequence, 0).astype(np.int32)
        suffixes = suffix_array(sequence)
        is_sampled = suffixes % sample_step == 0
        self._size = len(sequence)
        self._transform = _WaveletTree(sequence[suffixes - 1])
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every match of a row of ``patterns``.

        Pattern symbols must not exceed the largest symbol in the sequence.
        """
        pattern_ids, starts, ends = self._backward_search(patterns)
        return np.repeat(pattern_ids, ends - starts), self._locate(
            concat_ranges(starts, ends - starts)
        )

    def _backward_search(
        self, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching patterns and the suffix array range of each."""
        active_ids = np.arange(len(patterns))
        bounds = np.tile([[0], [self._size]], len(patterns))
        for position in reversed(range(patterns.shape[1])):
            symbols = patterns[active_ids, position]
            unpadded = symbols != PADDING
            bounds[:, unpadded] = self._transform.step_back(
                symbols[unpadded], bounds[:, unpadded]
            )
            has_match = bounds[0] < bounds[1]
            active_ids = active_ids[has_match]
            bounds = bounds[:, has_match]
        return active_ids, bounds[0], bounds[1]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to positions by LF-mapping each back to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.predecessors(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps += 1
        return positions


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence that ends with a unique 0 sentinel.

    Uses prefix doubling: the first pass sorts by as many symbols as fit in a machine word, and
    each later pass doubles the prefix length for the suffixes that are still tied.
    """
    size = len(sequence)
    symbol_bits = max(int(sequence.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.append(sequence, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        order[rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(rows * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class _RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions with the given bits through a stable partition that puts zeros first."""
        ranks = self.rank(positions)
        return np.where(bits, self._zeros + ranks, positions - ranks)


class _WaveletTree:
    """A wavelet tree with one bit vector per level (a wavelet matrix).

    It branches on the least significant bit first, so its leaves are sorted by symbol. A
    traversal therefore yields a symbol's rank plus the count of all smaller symbols. This is
    the LF mapping, which takes a suffix to the one that starts one symbol earlier.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(_RankBitVector(is_set))
            symbols = np.concatenate(
                (symbols.compress(~is_set), symbols.compress(is_set))
            )

    def step_back(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.descend(positions, symbols >> level & 1)
        return positions

    def predecessors(self, positions: np.ndarray) -> np.ndarray:
        """Apply ``step_back`` (the LF mapping) using the symbol stored at each position."""
        for bit_vector in self._levels:
            positions = bit_vector.descend(positions, bit_vector.at(positions))
        return positions
