"""Extract the text windows used by the string kernel: word unigrams and bigrams.

A word is a whitespace-delimited token with non-letters removed. If non-letters split a token into several runs of
letters, each run is also a window. Adjacent words in the same sentence are joined with a space to form a bigram.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace

from termsight.llm.columns import text_or_empty
from termsight.llm.tasks import lengths_to_offsets
from termsight.llm.words import Words

# Longer runs of letters are not real words in any space-delimited language.
MAX_WINDOW_BYTES = 96

_NOT_LETTERS = r"[^\pL\pM]+"
_GAP_BETWEEN_LONE_LETTERS = r" (?<=(?<!\S)\p{L}\p{Punct}? ) *(?=\p{L}(?!\p{L}))"
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


def normalize_text() -> Column:
    """Lowercase the text and rejoin spaced-out letters."""
    return regexp_replace(lower(text_or_empty()), _GAP_BETWEEN_LONE_LETTERS, "")


def build_boundary_mask(windows: Iterable[str]) -> np.ndarray:
    """Build a boolean mask of the (first byte, last byte) pairs that occur in ``windows``."""
    boundary_mask = np.zeros((256, 256), bool)
    for encoded in map(str.encode, filter(None, windows)):
        boundary_mask[encoded[0], encoded[-1]] = True
    return boundary_mask


def extract_windows(
    texts: pa.Array, boundary_mask: np.ndarray | None = None
) -> tuple[np.ndarray, pa.Array]:
    """Return (text indices, windows) for the normalized texts, optionally filtered by ``boundary_mask``."""

    def is_candidate(
        first: np.ndarray, last: np.ndarray, size: np.ndarray
    ) -> np.ndarray:
        return (
            (size > 0)
            & (size <= MAX_WINDOW_BYTES)
            & (boundary_mask is None or boundary_mask[first, last])
        )

    words = Words(texts)
    runs = pc.split_pattern_regex(words.vocabulary, _NOT_LETTERS)
    letters = pc.binary_join(runs, "")
    first, last, size = _boundary_bytes_and_sizes(letters)
    unigram_indices = np.flatnonzero(is_candidate(first, last, size)[words.ids])

    run_stats = _boundary_bytes_and_sizes(runs.values)
    is_subword = is_candidate(*run_stats) & (
        run_stats[2] < size[pc.list_parent_indices(runs).to_numpy()]
    )
    offsets = lengths_to_offsets(is_subword)[runs.offsets.to_numpy()].astype(np.int32)
    split_indices = np.flatnonzero((np.diff(offsets) > 0)[words.ids])
    subwords = pa.ListArray.from_arrays(offsets, runs.values.filter(is_subword)).take(
        words.ids[split_indices]
    )

    left, right = words.ids[:-1], words.ids[1:]
    continues_sentence = (size > 0) & ~_ENDS_SENTENCE[
        _boundary_bytes_and_sizes(words.vocabulary)[1]
    ]
    is_bigram = (
        (words.remaining[:-1] > 1) & continues_sentence[left] & (size > 0)[right]
    )
    bigram_indices = np.flatnonzero(
        is_bigram & is_candidate(first[left], last[right], size[left] + size[right])
    )
    bigrams = pc.binary_join_element_wise(
        letters.take(left[bigram_indices]), letters.take(right[bigram_indices]), " "
    )

    starts = np.concatenate(
        [
            unigram_indices,
            split_indices[pc.list_parent_indices(subwords).to_numpy()],
            bigram_indices,
        ]
    )
    return words.owners[starts], pa.concat_arrays(
        [letters.take(words.ids[unigram_indices]), subwords.flatten(), bigrams]
    )


def _boundary_bytes_and_sizes(
    values: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first byte, last byte and size of each string. The bytes are undefined for empty strings."""
    sizes = pc.binary_length(values).to_numpy()
    offsets = lengths_to_offsets(sizes)
    data = np.append(np.frombuffer(values.buffers()[2] or b"", np.uint8), np.uint8(0))
    return data[offsets[:-1]], data[offsets[1:] - 1], sizes
