"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes, and within a size band their Hamming distance is at most k.
The element domain is partitioned into groups, and each group into parts. A signature is the
hash of a set's elements in all but one part of a group. Changing every signature of a group
takes at least two differences, so with more than k / 2 groups, similar sets share a signature.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np

from cardwarden.llm.arrays import mix64

# The low bits of a signature store its band index.
BAND_COUNT = 64
# Maximum set size of each band. A pair belongs to the band of its larger set.
_BAND_UPPER_BOUNDS = [int(8 * 1.6**band) for band in range(BAND_COUNT)]
_PARTS_PER_GROUP = 3


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme in which sets with similarity >= ``threshold`` share several signatures.

    Signatures of empty subsets would match unrelated sets, so they are dropped. To compensate,
    each set uses as many groups as needed to guarantee ``overlap`` signatures in common with
    any similar set.
    """

    threshold: Fraction

    def overlap(self, band: int) -> int:
        """Return the minimum number of a band's signatures that two similar sets in it share."""
        return (
            1
            + self._differences(_BAND_UPPER_BOUNDS[band], _BAND_UPPER_BOUNDS[band]) // 6
        )

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """Return a set's signatures in all its bands, given its sorted, uniform 64-bit hashes."""
        size = len(elements)
        if not size:
            return elements
        max_match_size = size * self.threshold.denominator // self.threshold.numerator
        prefix_sums = np.zeros(size + 1, np.uint64)
        elements.cumsum(out=prefix_sums[1:])
        signatures = []
        first_band, last_band = (
            bisect_left(_BAND_UPPER_BOUNDS, count) for count in (size, max_match_size)
        )
        for band in range(first_band, last_band + 1):
            max_distance = self._differences(
                size, min(max_match_size, _BAND_UPPER_BOUNDS[band])
            )
            hashes = self._subset_hashes(elements, prefix_sums, band, max_distance)
            signatures.append(hashes // BAND_COUNT * BAND_COUNT + band)
        return np.concatenate(signatures)

    def _subset_hashes(
        self,
        elements: np.ndarray,
        prefix_sums: np.ndarray,
        band: int,
        max_distance: int,
    ) -> np.ndarray:
        boundaries, salts, padding_hashes = _partition_band(self, band)
        boundary_sums = prefix_sums[elements.searchsorted(boundaries, "right")]
        part_hashes = (boundary_sums[1:] - boundary_sums[:-1]).reshape(salts.shape)
        # A group tolerates one difference only if at least two of its parts are non-empty.
        cumulative_tolerance = np.minimum((part_hashes != 0).sum(axis=1), 2).cumsum()
        required_tolerance = max_distance + self.overlap(band)
        n_groups = cumulative_tolerance.searchsorted(required_tolerance) + 1
        subset_sums = (
            part_hashes[:n_groups].sum(axis=1, keepdims=True) - part_hashes[:n_groups]
        )
        hashes = (subset_sums + salts[:n_groups])[subset_sums != 0]
        if cumulative_tolerance[-1] >= required_tolerance:
            return hashes
        # Very rarely a set occupies too few parts. All such sets in a band share padding hashes.
        return np.concatenate(
            (hashes, padding_hashes[: required_tolerance - cumulative_tolerance[-1]])
        )

    def _differences(self, size: int, other_size: int) -> int:
        """Return the maximum Hamming distance between two similar sets of the given sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )


@cache
def _partition_band(
    scheme: PartEnum, band: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a band's part boundaries, one salt per subset of parts, and its padding hashes."""
    required_tolerance = scheme._differences(
        _BAND_UPPER_BOUNDS[band], _BAND_UPPER_BOUNDS[band]
    ) + scheme.overlap(band)
    n_parts = _PARTS_PER_GROUP * (required_tolerance * 11 // 20 + 4)
    boundaries = np.arange(n_parts + 1, dtype=np.uint64) * ((2**64 - 1) // n_parts)
    boundaries[-1] = 2**64 - 1
    salts = mix64(np.arange(1, n_parts + required_tolerance + 1, dtype=np.uint64))
    return boundaries, salts[:n_parts].reshape(-1, _PARTS_PER_GROUP), salts[n_parts:]
