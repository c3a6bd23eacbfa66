"""Rule-based quality filtering: fixed length and repetition thresholds, then a hashed n-gram likelihood ratio.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted on trusted documents and one on
the full raw corpus (as in Xie et al., 2023). Text that is heavily overrepresented in the raw corpus scores far
below zero. Tasks emit only per-bucket counts, and the model size is fixed by ``n_buckets``.

Word shapes, which collapse runs of letters and digits, are also counted. Individual markup tokens and garbled words
are too rare to provide a signal, but they share a few shapes regardless of language.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    lit,
    regexp_count,
    size,
    split,
)

from termsight.llm.columns import WHITESPACE, text_or_empty, with_struct_fields
from termsight.llm.tasks import map_slices, iter_slices, make_struct_array
from termsight.llm.words import Words
from termsight.runtime import run_concurrently

N_BUCKETS = 1 << 18
NGRAM_WIDTHS = (1, 2)
PSEUDO_COUNT = 16.0
MIN_LOG_RATIO = -0.1

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "[#*$%&|<>]"


def fit_log_ratios(
    trusted_df: DataFrame, raw_df: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Compute the log ratio of each bucket's probability in ``trusted_df`` to its probability in ``raw_df``.

    All rows of both inputs are counted. The larger side's counts are scaled down to the smaller total before smoothing,
    so rare n-grams have negligible weight. If either input has no words, there is no signal and all log ratios are 0.
    """
    counts = run_concurrently(
        raw_df.sparkSession,
        lambda: _bucket_counts(trusted_df, n_buckets),
        lambda: _bucket_counts(raw_df, n_buckets),
    )
    min_total = min(side.sum() for side in counts)
    trusted_counts, raw_counts = (
        side * (min_total / max(side.sum(), 1)) + PSEUDO_COUNT for side in counts
    )
    return np.log(trusted_counts / raw_counts).astype(np.float32)


def apply_rules(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add document-level quality metrics and filter flags, replacing existing columns with the same names.

    * ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and ``#*$%&|<>`` characters.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a trigram that occurs more than once.
    * ``base_failed``: true if there are fewer than 50 words, or more than half are in repeated trigrams.
    * ``log_ratio``: mean of ``log_ratios`` over the text's n-grams.
    * ``kept``: true if the base rules pass and ``log_ratio`` is at least ``min_log_ratio`` (inclusive).

    Null or empty text scores 0 on every metric and fails. The result depends only on the text, so duplicate rows
    get the same result. Empty input produces empty output.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(texts: pa.Array) -> pa.StructArray:
        words = Words(texts)
        ratios = broadcast_ratios.value
        total = sum(
            words.per_text(ratios[buckets] * in_bounds)
            for buckets, in_bounds in _ngram_buckets(words, len(ratios))
        )
        n_ngrams = words.counts + sum(
            np.maximum(words.counts - width + 1, 0) for width in NGRAM_WIDTHS
        )
        return make_struct_array(
            n_words=words.counts,
            word_chars=words.per_text(words.lengths()).astype(np.int64),
            n_repeat_words=words.per_text(_in_repeated_window(words)).astype(np.int64),
            log_ratio=total / np.maximum(n_ngrams, 1),
        )

    schema = (
        "n_words bigint, word_chars bigint, n_repeat_words bigint, log_ratio double"
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return with_struct_fields(
        docs, map_slices(text_or_empty(), compute_metrics, schema)
    ).withColumns(
        {
            "n_symbols": regexp_count(text_or_empty(), lit(SYMBOLS)).cast("bigint"),
            "n_dup_lines": _count_duplicate_lines(text_or_empty()),
            "base_failed": base_failed,
            "kept": ~base_failed & (col("log_ratio") >= min_log_ratio),
        }
    )


def _bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(n_buckets, np.int64)
        for batch in iter_slices(batches):
            for buckets, in_bounds in _ngram_buckets(Words(batch["text"]), n_buckets):
                partition_counts += np.bincount(buckets[in_bounds], minlength=n_buckets)
        nonzero_buckets = np.flatnonzero(partition_counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "n": partition_counts[nonzero_buckets]}
        )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _ngram_buckets(
    words: Words, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the bucket at each word position and a mask of n-grams that fit within their text."""
    yield (words.shape_hashes() % np.uint64(n_buckets)).view(
        np.int64
    ), words.remaining > 0
    for width in NGRAM_WIDTHS:
        yield (words.window_hashes(width) % np.uint64(n_buckets)).view(
            np.int64
        ), words.remaining >= width


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in windows that repeat within a text. Dictionary encoding, unlike hashing, keeps the result exact."""
    starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
    window_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        extended_ids = (
            window_ids.astype(np.int64) * len(words.vocabulary)
            + words.ids[starts + offset]
        )
        window_ids = pa.array(extended_ids).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated]
        window_ids = window_ids[is_repeated]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    return (size(lines) - size(array_distinct(lines))).cast("bigint")
