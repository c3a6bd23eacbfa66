"""Tokenize a batch of texts into flat arrays for the word counting and hashing operators."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from termsight.llm.tasks import lengths_to_offsets

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Word shape placeholders for runs of uppercase letters, other letters and digits.
_SHAPE_REPLACEMENTS = {
    r"\p{Lu}+": "A",
    r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}]+": "a",
    r"\p{N}+": "0",
}


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class Words:
    """Dictionary-encoded words in input order. Word ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``owners[i]``."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()[is_word]
        self.offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.float64)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.ids]

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.ids))

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word n-gram starting at each word, truncated at the end of its text."""
        combined = self._hashes.copy()
        for offset in range(1, width):
            combined *= _GOLDEN_RATIO
            combined[:-offset] += self._hashes[offset:] * (
                self.remaining[:-offset] > offset
            )
        return splitmix64_finalize(combined)

    def shape_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word's shape. For example, ``Room-101!`` has the shape ``Aa-0!``."""
        shapes = self.vocabulary
        for pattern, replacement in _SHAPE_REPLACEMENTS.items():
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        encoded = shapes.dictionary_encode()
        return _hash_strings(encoded.dictionary)[encoded.indices.to_numpy()][self.ids]

    @cached_property
    def _hashes(self) -> np.ndarray:
        return _hash_strings(self.vocabulary)[self.ids]


def _hash_strings(values: pa.Array) -> np.ndarray:
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
