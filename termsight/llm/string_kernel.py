"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and a support vector machine on its Nystroem features.

Similarity is measured by shared character subsequences, with a decay penalty for each skipped character, which
makes it robust to character insertions. The kernel is anchored: it is 0 unless both words have the same first
and last characters. Subsequences are hashed and may skip only a few characters, which keeps the
features sparse. A "word" here is any short string and may contain spaces.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

from termsight.llm.tasks import lengths_to_offsets
from termsight.llm.words import splitmix64_finalize

SUBSEQUENCE_LENGTHS = (3, 4, 5)
MAX_SKIPPED = 2
DECAY = 0.9
FEATURE_BITS = 22

# Character offsets of each subsequence, relative to its first character.
_PATTERNS = [
    (0, *offsets)
    for length in SUBSEQUENCE_LENGTHS
    for offsets in combinations(range(1, length + MAX_SKIPPED), length - 1)
]
_PREFIX_PATTERNS = [
    pattern for pattern in _PATTERNS if len(pattern) == min(SUBSEQUENCE_LENGTHS)
]
# The word index, feature ID and skip count are packed into a 32-bit key for fast sorting.
_SKIP_BITS = MAX_SKIPPED.bit_length()
_WORDS_PER_BATCH = 1 << 32 - FEATURE_BITS - _SKIP_BITS
_DECAYS = DECAY ** np.arange(1 << _SKIP_BITS)
_WORDS_PER_WALK = 4_096
# The prefix filter drops this many low bits of each feature ID so that it fits in the CPU cache.
_IGNORED_BITS = 3
_MAX_NEWTON_STEPS = 200


class _LetterBatch:
    """Flattened code points of a batch of words, each with its word index (``rows``) and distance to word end (``room``)."""

    def __init__(self, words: list[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        ends = np.cumsum(lengths)[lengths > 0]
        sizes = lengths[lengths > 0]
        self.rows = np.repeat(np.arange(len(words)), lengths)
        self.room = np.repeat(ends, sizes) - np.arange(len(self.codes))
        self.hashes = _letter_hashes(int(self.codes.max(initial=0)).bit_length())
        boundary_codes = (self.codes[ends - sizes] << 32 | self.codes[ends - 1]).astype(
            np.uint64
        )
        self._anchors = np.repeat(_hash_to_features(~boundary_codes), sizes)

    def features(
        self, patterns: list[tuple[int, ...]]
    ) -> Iterator[tuple[tuple[int, ...], np.ndarray, np.ndarray]]:
        """Yield each pattern, its feature ID at each start position, and a mask of where it fits within the word."""
        position_hashes = self.hashes[: max(map(len, patterns))].take(
            self.codes, axis=1
        )
        for pattern in patterns:
            feature_ids = self._anchors.copy()
            for hashes, offset in zip(position_hashes, pattern):
                feature_ids[: -offset or None] ^= hashes[offset:]
            yield pattern, feature_ids, self.room > pattern[-1]


def _hash_to_features(values: np.ndarray) -> np.ndarray:
    return (splitmix64_finalize(values) >> 64 - FEATURE_BITS).astype(np.uint32)


@cache
def _letter_hashes(code_bits: int) -> np.ndarray:
    """Precompute the hash of every ``code_bits``-bit code point at each subsequence position."""
    codes = np.arange(1 << code_bits, dtype=np.uint64)
    return np.stack(
        [
            _hash_to_features(codes + (position + 1 << 32))
            for position in range(max(SUBSEQUENCE_LENGTHS))
        ]
    )


def _iter_batches(
    words: list[str], batch_size: int = _WORDS_PER_BATCH
) -> Iterator[tuple[slice, _LetterBatch]]:
    for start in range(0, len(words), batch_size):
        span = slice(start, min(start + batch_size, len(words)))
        yield span, _LetterBatch(words[span])


def _n_skipped(pattern: tuple[int, ...]) -> int:
    return pattern[-1] + 1 - len(pattern)


def _subsequence_counts(
    batch: _LetterBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature ID and gap-weighted count of each word's distinct subsequences."""
    row_bits = batch.rows.astype(np.uint32) << FEATURE_BITS + _SKIP_BITS
    occurrences = [
        (row_bits | feature_ids << _SKIP_BITS | _n_skipped(pattern))[in_bounds]
        for pattern, feature_ids, in_bounds in batch.features(_PATTERNS)
    ]
    keys = np.sort(np.concatenate(occurrences))
    flat_indices = keys >> _SKIP_BITS
    is_first = np.diff(flat_indices, prepend=~flat_indices[:1]) != 0
    counts = np.bincount(np.cumsum(is_first), _DECAYS[keys & (1 << _SKIP_BITS) - 1])[1:]
    flat_indices = flat_indices[is_first].astype(np.int64)
    return flat_indices >> FEATURE_BITS, flat_indices & (1 << FEATURE_BITS) - 1, counts


def features(
    words: list[str],
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (slice, rows, columns, values) per batch: sparse unit vectors whose dot products give the normalised kernel."""
    for span, batch in _iter_batches(words):
        rows, columns, counts = _subsequence_counts(batch)
        yield span, rows, columns, counts / np.sqrt(np.bincount(rows, counts**2))[rows]


class Landmarks:
    """A small set of reference words used as the basis for the Nystroem approximation."""

    def __init__(self, words: list[str]):
        self.words = words
        parts = [
            (span.start + rows, columns, values)
            for span, rows, columns, values in features(words)
        ]
        rows, columns, values = map(np.concatenate, zip(*parts))
        order = np.argsort(columns, kind="stable")
        self._rows = rows[order]
        self._columns = columns[order]
        self._values = values[order]

    def kernel(self, words: list[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        gram = np.zeros((len(words), len(self.words)), np.float32)
        for span, rows, columns, values in features(words):
            starts = np.searchsorted(self._columns, columns)
            n_matches = np.searchsorted(self._columns, columns, "right") - starts
            matches = np.repeat(
                starts - lengths_to_offsets(n_matches)[:-1], n_matches
            ) + np.arange(n_matches.sum())
            flat_indices = (
                np.repeat(rows * len(self.words), n_matches) + self._rows[matches]
            )
            products = np.repeat(values, n_matches) * self._values[matches]
            gram[span] = np.bincount(flat_indices, products, gram[span].size).reshape(
                -1, len(self.words)
            )
        return gram

    def collapsed(self, coefficients: np.ndarray) -> "FeatureWeights":
        """Convert a weighted sum of the landmarks into per-feature weights for ``inner_products``."""
        weights = np.full(1 << FEATURE_BITS, np.nan, np.float32)
        weights[self._columns] = 0
        np.add.at(weights, self._columns, self._values * coefficients[self._rows])
        prefix_filter = np.zeros(len(weights) >> _IGNORED_BITS, bool)
        for _, feature_ids, in_bounds in _LetterBatch(self.words).features(
            _PREFIX_PATTERNS
        ):
            prefix_filter[feature_ids[in_bounds] >> _IGNORED_BITS] = True
        return FeatureWeights(weights, prefix_filter)


@dataclass(frozen=True)
class FeatureWeights:
    """Per-feature weights (NaN if absent from all landmarks) and a prefix filter of the shortest landmark subsequences."""

    weights: np.ndarray
    openings: np.ndarray

    def sums(self, words: list[str]) -> np.ndarray:
        """Compute each word's gap-weighted sum over the subsequences it shares with a landmark.

        A landmark that contains a subsequence also contains its prefixes, so only matching subsequences need to be
        extended. A typical word is pruned after the shortest subsequences.
        """
        sums = np.zeros(len(words))
        for span, batch in _iter_batches(words, _WORDS_PER_WALK):
            candidates = self._opened(batch)
            for length in SUBSEQUENCE_LENGTHS:
                ends, feature_ids, skips = map(np.concatenate, zip(*candidates))
                weights = self.weights.take(feature_ids)
                matches = np.flatnonzero(~np.isnan(weights))
                ends, feature_ids, skips, weights = (
                    values.take(matches)
                    for values in (ends, feature_ids, skips, weights)
                )
                sums[span] += np.bincount(
                    batch.rows[ends],
                    weights * _DECAYS.take(skips),
                    span.stop - span.start,
                )
                candidates = _extend_subsequences(
                    batch, length, ends, feature_ids, skips
                )
        return sums

    def _opened(
        self, batch: _LetterBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the last character index, feature ID and skip count of the shortest subsequences that pass the filter."""
        for pattern, feature_ids, in_bounds in batch.features(_PREFIX_PATTERNS):
            starts = np.flatnonzero(
                self.openings.take(feature_ids >> _IGNORED_BITS) & in_bounds
            )
            yield starts + pattern[-1], feature_ids[starts], np.full(
                len(starts), _n_skipped(pattern), np.int8
            )


def _extend_subsequences(
    batch: _LetterBatch,
    length: int,
    ends: np.ndarray,
    feature_ids: np.ndarray,
    skips: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield every valid one-character extension of the given subsequences of ``length`` characters."""
    max_gaps = np.minimum(MAX_SKIPPED - skips, batch.room[ends] - 2)
    for gap in range(MAX_SKIPPED + 1):
        active = np.flatnonzero(max_gaps >= gap)
        next_ends = ends[active] + (gap + 1)
        yield next_ends, feature_ids[active] ^ batch.hashes[length][
            batch.codes[next_ends]
        ], skips[active] + gap


def inner_products(words: list[str], weights: FeatureWeights) -> np.ndarray:
    """Compute each word's weighted kernel sum over the landmarks. The cost is independent of the number of landmarks."""
    squared_norms = np.zeros(len(words))
    for span, batch in _iter_batches(words):
        rows, _, counts = _subsequence_counts(batch)
        squared_norms[span] = np.bincount(rows, counts**2, span.stop - span.start)
    return weights.sums(words) / np.sqrt(np.maximum(squared_norms, 1))


def upper_bounds(words: list[str], weights: FeatureWeights) -> np.ndarray:
    """Compute a cheap upper bound on ``inner_products`` by skipping the sort that merges duplicate subsequences.

    Leaving duplicates unmerged does not change the weighted sum and can only underestimate the norm in the denominator.
    The norm then depends only on word length.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    sizes = np.arange(lengths.max(initial=0) + 1)
    squared_norms = sum(
        np.maximum(sizes - pattern[-1], 0) * _DECAYS[_n_skipped(pattern)] ** 2
        for pattern in _PATTERNS
    )
    return (
        np.maximum(weights.sums(words), 0)
        / np.sqrt(np.maximum(squared_norms, 1))[lengths]
    )


def fit_svm(
    landmarks: Landmarks, words: list[str], labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the landmark coefficients and bias that minimise the squared hinge loss, using Newton's method in the primal.

    A word's Nystroem features are its kernel values against the landmarks, whitened by the landmark kernel matrix.
    """
    eigvals, eigvecs = np.linalg.eigh(
        landmarks.kernel(landmarks.words).astype(np.float64)
    )
    whitening = (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
        np.float32
    )
    design_matrix = np.ones((len(words), whitening.shape[1] + 1), np.float32)
    design_matrix[:, :-1] = landmarks.kernel(words) @ whitening
    design_matrix *= labels[:, None]

    def hinge_losses(candidate: np.ndarray) -> np.ndarray:
        return np.maximum(1 - design_matrix @ candidate.astype(np.float32), 0)

    def loss(candidate: np.ndarray) -> float:
        return candidate @ candidate + costs @ hinge_losses(candidate) ** 2

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        active = hinge_losses(weights) > 0
        sqrt_costs = np.sqrt(costs[active]).astype(np.float32)
        support = design_matrix[active] * sqrt_costs[:, None]
        step = (
            np.linalg.solve(
                support.T @ support + np.eye(len(weights)), sqrt_costs @ support
            )
            - weights
        )
        prev_loss = loss(weights)
        while loss(weights + step) > prev_loss:
            step /= 2
        weights = weights + step
        if prev_loss - loss(weights) <= 1e-6 * prev_loss:
            return whitening @ weights[:-1], float(weights[-1])
    raise RuntimeError(
        f"the support vector machine did not settle in {_MAX_NEWTON_STEPS} steps"
    )
