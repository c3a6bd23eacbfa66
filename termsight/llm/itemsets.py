"""Exact counts of frequent phrases using dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is partitioned into a few shards, which are scanned round-robin, one per step. Single words are counted
from the first step. A longer phrase becomes active in the step after both of its subphrases (without the first word
and without the last) reach the threshold. It is then counted for one full cycle, which covers every shard exactly
once. Each step therefore counts phrases of several lengths, each at a different point in its cycle.

Candidates are never materialized, since that would require a cross join of all frequent words. Instead, a scan looks
up each subphrase in a fixed-size hash table, whose slot stores the step from which it is considered frequent. Slots
are write-once, so a phrase's cycle never shifts. Hash collisions can only activate a phrase early or unnecessarily.
Counts are grouped by the phrase text, so they remain exact at any load factor.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    shiftright,
)

from termsight.llm.columns import text_or_empty
from termsight.llm.tallies import (
    SETTLED,
    PARTIAL_COUNT_SCHEMA,
    PartialCountStore,
    pack_counts,
)
from termsight.llm.tasks import iter_slices
from termsight.llm.words import Words
from termsight.runtime import stage, stage_as_parquet
from termsight.session import runtime_defaults

UNKNOWN_LANGUAGE = "und"
N_SHARDS = 4
TABLE_BITS = 23
# Phrases never span these punctuation marks or line breaks.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_NEVER_FREQUENT = 255
# Extra hash bits that distinguish phrases in the same slot, so their counts are rarely summed together.
_SPARE_BITS = 8
_SLICE_BYTES = 4 << 20
_NORMALIZATION_TABLE = bytes.maketrans(
    PHRASE_DELIMITERS + string.ascii_uppercase.encode(),
    b"\n" * len(PHRASE_DELIMITERS) + string.ascii_lowercase.encode(),
)
_STEP_CONF = {
    # Shuffle files can be cleaned up because no step reuses those of an earlier step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3800k",
}


@dataclass(frozen=True)
class PhraseCounts:
    """Results: ``phrases`` (``lang``, ``phrase``, ``n_words``, ``count``) and ``totals`` (``n_words`` per ``lang``)."""

    phrases: DataFrame
    totals: DataFrame


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    n_shards: int = N_SHARDS,
    table_bits: int = TABLE_BITS,
) -> PhraseCounts:
    """Find all phrases of 1 to ``max_words`` words that occur at least ``min_count`` times within a ``lang``.

    The full ``text`` is lowercased (ASCII only), split into segments on ``PHRASE_DELIMITERS`` and into words on spaces
    and tabs. Every occurrence within a segment is counted, including overlapping ones and those in duplicate rows.
    Null text is treated as empty, a null language becomes ``und``, other columns are ignored, and empty input returns
    empty results.

    The broadcast hash table uses ``2 ** table_bits`` bytes per phrase length. Pruning is effective as long as it has
    several times more slots than there are frequent phrases. Neither its size nor ``n_shards`` affects the result.
    """
    if (
        min(min_count, max_words, n_shards) < 1
        or max_words * n_shards >= _NEVER_FREQUENT // 2
        or not 6 <= table_bits <= 28
    ):
        raise ValueError(
            "min_count, max_words and n_shards must be positive and few, and table_bits from 6 to 28"
        )
    spark = docs.sparkSession
    table = _StepTable(max_words, table_bits)
    texts = docs.select(
        coalesce(
            make_valid_utf8(col("lang").cast("string")), lit(UNKNOWN_LANGUAGE)
        ).alias("lang"),
        text_or_empty().alias("text"),
        (monotonically_increasing_id() % n_shards).alias("shard"),
    )
    with runtime_defaults(spark, _STEP_CONF):
        shards = stage_as_parquet(
            texts.withColumn("n_bytes", octet_length("text")), "shard"
        )
        count_store = PartialCountStore(
            spark, shards.agg(F.sum("n_bytes")).first()[0] or 0
        )
        for step in count():
            if not (lengths := table.lengths_in_cycle(step, n_shards)):
                break
            cycle = range(max(step - n_shards + 1, 0), step + 1)
            _scan(
                shards.filter(col("shard") == step % n_shards),
                table,
                cycle,
                lengths,
                count_store,
            )
            if lengths[0] < max_words:
                in_cycle = (col("since") >= cycle.start) & (col("n_words") < max_words)
                table.mark(
                    count_store.frequent_keys(cycle, in_cycle, min_count), step + 1
                )
        # Maximum-length phrases never activate longer ones, so their keys are aggregated only once.
        table.mark(
            count_store.frequent_keys(
                range(step), col("n_words") == max_words, min_count
            ),
            step,
        )

        # Most phrases finish their cycle below the threshold, so filter them out before shuffling the phrase text.
        phrases = (
            count_store.phrases(range(step), table.is_marked(spark))
            .groupBy("lang", "phrase", "n_words")
            .agg(F.sum("count").alias("count"))
        )
        unigram_counts = count_store.read(range(n_shards)).filter("n_words = 1")
        totals = unigram_counts.groupBy("lang").agg(F.sum("total").alias("n_words"))
        return PhraseCounts(
            stage(phrases.filter(col("count") >= min_count)), stage(totals)
        )


class _StepTable:
    """One hash table per phrase length, storing the step from which each slot's phrases are considered frequent.

    The low-order bits of a phrase's ``key`` are its slot index, and the next byte is its length minus one.
    """

    def __init__(self, n_lengths: int, table_bits: int):
        self.steps = np.full((n_lengths, 1 << table_bits), _NEVER_FREQUENT, np.uint8)
        self._cell = col("key").bitwiseAND((256 << table_bits) - 1)
        self._latest_starts = {1: 0}

    def lengths_in_cycle(self, step: int, n_shards: int) -> list[int]:
        """Return the phrase lengths that may have active phrases in this step."""
        return sorted(
            length
            for length, start in self._latest_starts.items()
            if step < start + n_shards
        )

    def mark(self, frequent_keys: DataFrame, step: int) -> None:
        """Write ``step`` to these keys' empty slots. Keys are collected as a bitmap, bounded by the table size."""
        slot_bit = call_function(
            "shiftleft", lit(1).cast("bigint"), (self._cell % 64).cast("int")
        )
        bitmap = (
            frequent_keys.groupBy(shiftright(self._cell, 6))
            .agg(bit_or(slot_bit))
            .toArrow()
        )
        base_slots = 64 * bitmap[0].to_numpy()
        bits = bitmap[1].to_numpy()
        steps = self.steps.reshape(-1)
        for bit_offset in range(64):
            slots = base_slots[bits >> bit_offset & 1 == 1] + bit_offset
            if len(new_slots := slots[steps[slots] == _NEVER_FREQUENT]):
                steps[new_slots] = step
                min_length = int(new_slots.min()) // self.steps.shape[1] + 1
                self._latest_starts |= dict.fromkeys(
                    range(min_length + 1, len(self.steps) + 1), step
                )

    def is_marked(self, spark: SparkSession) -> Callable[[np.ndarray], np.ndarray]:
        """Return a vectorized predicate for use on executors that checks whether each key's slot is set."""
        bitmap = spark.sparkContext.broadcast(
            np.packbits(self.steps.reshape(-1) < _NEVER_FREQUENT, bitorder="little")
        )
        slot_mask = 256 * self.steps.shape[1] - 1
        return lambda keys: bitmap.value[(keys & slot_mask) >> 3] >> (keys & 7) & 1 == 1


def _scan(
    shard: DataFrame,
    table: _StepTable,
    cycle: range,
    lengths: list[int],
    tallies: PartialCountStore,
) -> DataFrame:
    """Write and return the partial counts of the phrases that are active in the last step of ``cycle``."""
    broadcast_steps = shard.sparkSession.sparkContext.broadcast(
        table.steps[: lengths[-1]]
    )
    n_buckets = tallies.n_buckets

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_slices(batches, _SLICE_BYTES):
            for length, phrase_counts in _active_phrases(
                texts, broadcast_steps.value, cycle, lengths
            ):
                yield pack_counts(phrase_counts, length, n_buckets)

    salted = shard.selectExpr("lang", "text", "xxhash64(lang) AS salt")
    try:
        return tallies.write(
            cycle[-1], salted.mapInArrow(count_phrases, PARTIAL_COUNT_SCHEMA)
        )
    finally:
        broadcast_steps.destroy()


def _active_phrases(
    texts: pa.RecordBatch, steps: np.ndarray, cycle: range, lengths: list[int]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (length, counts) for the phrases activated during ``cycle``.

    Phrases that are not yet frequent also include their activation step and hash key.
    """
    segments = pc.split_pattern(_normalize_texts(texts["text"]), "\n")
    words = Words(segments.values)
    languages = texts["lang"].dictionary_encode()
    row_indices = pc.list_parent_indices(segments).to_numpy()[words.owners]
    salts = texts["salt"].to_numpy()[row_indices]
    language_ids = languages.indices.to_numpy()[row_indices]
    n_slots = steps.shape[1]
    active_from = np.zeros(len(words.ids), np.uint8)
    hash_mask = ((256 * n_slots << _SPARE_BITS) - 1) & ~(255 * n_slots)
    for length in range(1, lengths[-1] + 1):
        keys = (words.window_hashes(length).view(np.int64) ^ salts) & hash_mask | (
            length - 1
        ) * n_slots
        frequent_from = np.maximum(active_from, steps[length - 1][keys & n_slots - 1])
        if length in lengths and len(
            starts := np.flatnonzero(
                (active_from >= cycle.start) & (active_from < cycle.stop)
            )
        ):
            first_starts, counts = _count_distinct(
                starts,
                [language_ids[starts], *(words.ids[starts + n] for n in range(length))],
            )
            phrase_words = [
                words.vocabulary.take(words.ids[first_starts + n])
                for n in range(length)
            ]
            is_frequent = frequent_from[first_starts] < cycle.stop
            yield length, pa.record_batch(
                {
                    "lang": pa.DictionaryArray.from_arrays(
                        language_ids[first_starts], languages.dictionary
                    ),
                    "phrase": pc.binary_join_element_wise(*phrase_words, " "),
                    "count": counts,
                    "key": np.where(is_frequent, 0, keys[first_starts]),
                    "since": np.where(
                        is_frequent, SETTLED, active_from[first_starts].astype(np.int32)
                    ),
                }
            )
        active_from = np.where(
            words.remaining > length,
            np.maximum(frequent_from, np.roll(frequent_from, -1)),
            _NEVER_FREQUENT,
        )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    _, offsets, data = texts.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_NORMALIZATION_TABLE))
    return pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets, normalized], offset=texts.offset
    )


def _count_distinct(
    starts: np.ndarray, parts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Group by the columns in ``parts`` and return each group's minimum start position and row count."""
    key_columns = {str(index): part for index, part in enumerate(parts)}
    grouped = pa.table(key_columns | {"start": starts}).group_by(
        list(key_columns), use_threads=False
    )
    aggregated = grouped.aggregate([("start", "min"), ("start", "count")])
    return aggregated["start_min"].to_numpy(), aggregated["start_count"].to_numpy()
