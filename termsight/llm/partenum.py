"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets are guaranteed to share signatures.

Shingle hashes are partitioned into groups, and each group into three parts. Each pair of parts in a group yields a
signature: the hash of the set's shingles in those parts. Two sets that differ in at most one shingle of a group share
one of its signatures, so it takes one difference to invalidate some of a group's signatures and two to invalidate all.
The Jaccard threshold bounds the number of differences in terms of set size, so each size band has its own partition.

Signatures that cover few shingles cause false positives. The scheme therefore uses more groups than the bound requires
and keeps only the signatures covering the most shingles, enough that invalidating them all takes more differences than
a similar set can have.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termsight.llm.words import Words, splitmix64_finalize

PARTS_PER_GROUP = 3
# Keep one spare signature per this many differences, so the join can skip a set's most frequent signatures.
DIFFERENCES_PER_SPARE = 4


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes. Shorter texts hash all their words as one."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.window_hashes(width)
    offsets = words.offsets.tolist()
    sets = []
    for start, end in zip(offsets, offsets[1:]):
        sorted_hashes = np.sort(
            hashes[start : max(end - width + 1, min(start + 1, end))]
        )
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets with a Jaccard similarity of at least ``threshold``."""

    threshold: Fraction

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return signatures for each size band (bit length) that could hold a similar set no larger than this one."""
        bands = range(
            self._smallest_partner(len(shingles)).bit_length(),
            len(shingles).bit_length() + 1,
        )
        return (
            np.concatenate([self._in_band(shingles, band) for band in bands])
            if len(shingles)
            else shingles
        )

    def n_shared(self, size: int) -> int:
        """Return the number of signatures a set of this size is guaranteed to share with any similar set."""
        return self._n_spare(self._smallest_partner(size)) + 1

    def _in_band(self, shingles: np.ndarray, band: int) -> np.ndarray:
        # Use 25% more groups than the band's largest set requires.
        n_groups = self._differences_to_spoil(2**band - 1) * 5 // 8 + 1
        n_parts = n_groups * PARTS_PER_GROUP
        part_ids = (shingles % np.uint64(n_parts)).view(np.int64)
        sums = np.zeros((n_groups, PARTS_PER_GROUP), np.uint64)
        np.add.at(sums.reshape(-1), part_ids, shingles)
        counts = np.bincount(part_ids, minlength=n_parts).reshape(sums.shape)

        # Signature i covers its group except part i. The sort order depends only on the signatures themselves.
        signature_sums = (sums.sum(axis=1, keepdims=True) - sums).reshape(-1)
        coverage_order = np.argsort(
            (counts - counts.sum(axis=1, keepdims=True)).reshape(-1), kind="stable"
        )
        cost = np.zeros(sums.shape, np.int64)
        cost[np.arange(n_groups), counts.argmin(axis=1)] = 1
        cost[np.arange(n_groups), -1 - counts[:, ::-1].argmax(axis=1)] = 1
        cumulative_cost = np.cumsum(cost.reshape(-1)[coverage_order])
        selected = coverage_order[
            : np.searchsorted(
                cumulative_cost, self._differences_to_spoil(len(shingles))
            )
            + 1
        ]
        return splitmix64_finalize(
            signature_sums[selected] + (selected << 6 | band).view(np.uint64)
        )

    def _smallest_partner(self, size: int) -> int:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def _max_differences(self, size: int) -> int:
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def _n_spare(self, size: int) -> int:
        return self._max_differences(size) // DIFFERENCES_PER_SPARE

    def _differences_to_spoil(self, size: int) -> int:
        return self._max_differences(size) + self._n_spare(size) + 1
