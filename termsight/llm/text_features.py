"""Language-agnostic text features based on character classes and word repetition."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termsight.llm.tasks import to_string_list
from termsight.llm.words import Words

CHARACTER_KINDS = [
    "letters",
    "capitals",
    "digits",
    "spaces",
    "line_breaks",
    "punctuation",
    "exclamations",
    "symbols",
]
FEATURES = [
    *CHARACTER_KINDS,
    "brevity",
    "log_word_length",
    "one_letter_words",
    "short_words",
    "long_words",
    "stutters",
    "repeated_words",
    "repeated_pairs",
    "repeated_runs_of_five",
]

# Smoothing terms added to the denominators so that a few unusual characters or words do not skew very short texts.
_PRIOR_CHARS = 100
_PRIOR_WORDS = 20
# Repeats are counted within segments of this many words, since any sufficiently long text contains repetition.
_SEGMENT_WORDS = 256
_PUNCTUATION = ".,;:'\"…·、。，；："


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All except word length are ratios normalized by text length."""
    words = Words(texts)
    lengths = words.lengths()
    is_adjacent_repeat = (words.ids == np.roll(words.ids, -1)) & (words.remaining > 1)
    word_counts = [
        *map(
            words.per_text,
            [
                lengths == 1,
                (lengths > 1) & (lengths <= 3),
                lengths > 20,
                is_adjacent_repeat,
            ],
        ),
        *(_count_repeated_windows(words, width) for width in (1, 2, 5)),
    ]
    char_counts = _count_characters_by_kind(texts)
    return np.column_stack(
        [
            char_counts / (char_counts.sum(axis=1, keepdims=True) + _PRIOR_CHARS),
            _PRIOR_WORDS / (words.counts + _PRIOR_WORDS),
            np.log1p(words.per_text(lengths) / np.maximum(words.counts, 1)),
            np.column_stack(word_counts) / (words.counts[:, None] + _PRIOR_WORDS),
        ]
    )


def _count_characters_by_kind(texts: pa.Array) -> np.ndarray:
    codes = np.frombuffer("".join(to_string_list(texts)).encode("utf-32-le"), "<i4")
    distinct_codes = np.flatnonzero(np.bincount(codes, minlength=1))
    kinds = np.zeros(codes.max(initial=0) + 1, np.int32)
    kinds[distinct_codes] = [
        CHARACTER_KINDS.index(_classify_character(chr(code))) for code in distinct_codes
    ]
    n_kinds = len(CHARACTER_KINDS)
    bins = (
        np.repeat(
            np.arange(len(texts), dtype=np.int32) * n_kinds,
            pc.utf8_length(texts).to_numpy(),
        )
        + kinds[codes]
    )
    return np.bincount(bins, minlength=len(texts) * n_kinds).reshape(-1, n_kinds)


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "capitals" if character.isupper() else "letters"
    if character.isspace():
        return "line_breaks" if character == "\n" else "spaces"
    if character in _PUNCTUATION or category in ("Pd", "Ps", "Pe", "Pi", "Pf"):
        return "punctuation"
    return (
        "digits"
        if category[0] == "N"
        else "exclamations" if character in "!?¡¿！？" else "symbols"
    )


def _count_repeated_windows(words: Words, width: int) -> np.ndarray:
    """Count, per text, the word n-grams that duplicate an earlier n-gram in the same segment."""
    is_segment_start = (
        words.counts[words.owners] - words.remaining
    ) % _SEGMENT_WORDS == 0
    # Pack the segment id into the high bits so that a single sort groups all duplicates.
    segment_ids = (np.cumsum(is_segment_start) - 1).astype(np.uint64)
    keys = np.sort(
        (segment_ids << 40 | words.window_hashes(width) >> 24)[words.remaining >= width]
    )
    duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount(
        words.owners[is_segment_start][duplicate_keys >> 40],
        minlength=len(words.counts),
    )
