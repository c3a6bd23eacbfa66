"""Token alignment between two tokenizers, for distillation and vocabulary transfer between models.

Each text is split into byte ranges, with one ``Fragment`` per range. Most texts fit in one range and are aligned
without a shuffle. Longer texts are chunked and repartitioned across tasks, and their fragments are merged by tree
reduction. Corpus statistics then need only DataFrame operations on each document's distinct links.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from termsight.llm import fragments
from termsight.llm.columns import text_or_empty
from termsight.llm.fragments import FRAGMENT_TYPE, Fragment
from termsight.llm.tasks import (
    CACHE_SLICE_BYTES,
    WorkerLocal,
    lengths_to_offsets,
    iter_slices,
    make_struct_array,
)
from termsight.llm.tokenizer_pair import TokenizerPair, read_tokenizer_pair
from termsight.operators.joins import lookup_join, union_all
from termsight.runtime import stage, stage_as_parquet
from termsight.session import runtime_defaults

CHUNK_BYTES = 64 << 10
FAN_IN = 16
TASK_BYTES = 16 << 20
MAX_BROADCAST_PAIRS = 250_000

_LINK_TYPE = pa.struct(dict.fromkeys(["a_id", "b_id", "n_uses"], pa.int32()))
_COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_ALIGNED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
        "groups": pa.string(),
        "links": pa.list_(_LINK_TYPE),
    }
)
_CHUNK_KEY_FIELDS = {"row": pa.int64(), "doc_id": pa.int64(), "chunk": pa.int64()}
_CHUNK_SCHEMA = pa.schema(
    {
        **_CHUNK_KEY_FIELDS,
        "height": pa.int32(),
        "text": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_NODE_SCHEMA = pa.schema({**_CHUNK_KEY_FIELDS, "fragment": FRAGMENT_TYPE})
_TOKENS_PER_BATCH = 1 << 18
_ALIGNMENT_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3800k",
}


def align_tokens(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Align each row's tokens and return ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links``.

    A is a byte-level ``tokenizers`` file and B is a SentencePiece model. Both encode the full text with a leading space
    and treat special token strings as plain text. ``groups`` lists the ids between token boundaries shared by both
    tokenizers, as in ``a1,a2|b1;a3|b2,b3``. An A token and a B token are linked if their byte ranges overlap. ``links``
    contains each distinct linked (``a_id``, ``b_id``) pair with its occurrence count ``n_uses``.

    If a text is null or empty, or either tokenizer's tokens do not reproduce it exactly, its counts are 0 and its
    ``groups`` and ``links`` are empty. Rows with null or duplicate ids are aligned independently. Other columns are
    ignored, and empty input returns no rows. ``chunk_bytes`` and ``fan_in`` do not affect the result.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError("chunk_bytes must be positive, and fan_in at least 2")
    aligner = WorkerLocal(
        docs.sparkSession, _Aligner, *read_tokenizer_pair(a_path, b_path)
    )

    def align_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, CACHE_SLICE_BYTES):
            yield from aligner.get().finish(
                batch["doc_id"], aligner.get().fragments_of(batch)
            )

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_batch in iter_slices(batches, 0):
            yield aligner.get().chunks_of(doc_batch, chunk_bytes, fan_in)

    def build_leaf_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            fragment_array = fragments.to_arrow(list(aligner.get().fragments_of(batch)))
            yield batch.select(list(_CHUNK_KEY_FIELDS)).append_column(
                "fragment", fragment_array
            )

    def finalize_root_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            yield from aligner.get().finish(
                batch["doc_id"], map(fragments.from_arrow, batch["fragment"])
            )

    def merge_fragments(children: pa.Table) -> pa.Table:
        ordered = children.sort_by("chunk")
        merged = fragments.to_arrow(
            [reduce(add, map(fragments.from_arrow, ordered["fragment"]))]
        )
        return pa.table(
            [*(ordered[name][:1] for name in ("row", "doc_id", "parent")), merged],
            schema=_NODE_SCHEMA,
        )

    prefixed_text = when(
        octet_length("text") > 0, concat(lit(" "), text_or_empty())
    ).otherwise("")
    texts = docs.select(col("doc_id").cast("bigint"), prefixed_text.alias("text"))
    is_long = octet_length("text") > chunk_bytes
    aligned_schema = from_arrow_schema(_ALIGNED_SCHEMA)
    node_schema = from_arrow_schema(_NODE_SCHEMA)
    short_texts = texts.where(~is_long).withColumns(
        {"start": lit(0), "end": octet_length("text")}
    )
    aligned_dfs = [short_texts.mapInArrow(align_short_texts, aligned_schema)]

    long_texts = texts.where(is_long).withColumn("row", monotonically_increasing_id())
    chunks = stage(
        long_texts.mapInArrow(split_into_chunks, from_arrow_schema(_CHUNK_SCHEMA))
    )
    chunk_stats = chunks.groupBy("height").agg(count("*"), F.sum(octet_length("text")))
    for height, n_chunks, n_bytes in chunk_stats.collect():
        n_partitions = max(
            n_bytes // TASK_BYTES,
            min(n_chunks, docs.sparkSession.sparkContext.defaultParallelism),
        )
        nodes = chunks.where(col("height") == height).repartition(
            n_partitions, "row", "chunk"
        )
        nodes = nodes.mapInArrow(build_leaf_nodes, node_schema)
        for _ in range(height):
            nodes = nodes.withColumn("parent", expr(f"chunk div {fan_in}"))
            nodes = nodes.groupBy("row", "parent").applyInArrow(
                merge_fragments, node_schema
            )
        aligned_dfs.append(nodes.mapInArrow(finalize_root_nodes, aligned_schema))
    return union_all(aligned_dfs)


def explode_groups(aligned: DataFrame) -> DataFrame:
    """Explode ``align_tokens`` output to one row per group: ``doc_id``, zero-based ``position``, ``a_ids``, ``b_ids``."""
    exploded = aligned.where("n_groups > 0").select(
        "doc_id", posexplode(split("groups", ";")).alias("position", "ids")
    )
    id_arrays = [
        split(substring_index("ids", "|", side), ",").cast("array<int>")
        for side in (1, -1)
    ]
    return exploded.select("doc_id", "position", *id_arrays).toDF(
        "doc_id", "position", "a_ids", "b_ids"
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Count the rows containing each (``a_id``, ``b_id``) link, and flag the most frequent per ``a_id`` as ``is_best``.

    Window partitions are bounded by B's vocabulary size, since an A id has at most one pair per B id.
    """
    counts = aligned.select(inline("links")).groupBy("a_id", "b_id").count()
    return counts.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("a_id"))
    )


def with_link_support(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``links`` with ``n_best`` and ``count_sum``, which measure how frequent a row's links are in the corpus.

    ``count_sum`` sums the ``pair_counts`` of a row's links, and ``n_best`` counts the links flagged ``is_best``, ties
    included. Both are 0 for rows without links and overwrite existing columns of the same name. Other columns are kept
    and should be narrow. Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast. Only the remaining
    links go through a shuffle join, which therefore has no hot keys.
    """
    passthrough_columns = aligned.drop("links", "n_best", "count_sum").columns
    passthrough = struct(*(aligned[f"`{name}`"] for name in passthrough_columns)).alias(
        "own"
    )
    with runtime_defaults(aligned.sparkSession, _ALIGNMENT_CONF):
        staged = stage_as_parquet(
            aligned.select(
                monotonically_increasing_id().alias("row"), passthrough, "links"
            )
        )
    counts = stage(pair_counts(staged))
    is_frequent = col("count") >= _broadcast_count_threshold(
        counts, max_broadcast_pairs
    )
    metrics = {
        "n_best": "if(is_best, n_uses, 0)",
        "count_sum": "nvl(count, 0) * n_uses",
    }
    partial_totals = (
        staged.select("row", inline("links"))
        .join(broadcast(counts.where(is_frequent)), ["a_id", "b_id"], "left")
        .groupBy(
            "row",
            *(
                expr(f"if(count IS NULL, {name}, null) AS {name}")
                for name in ("a_id", "b_id")
            ),
        )
        .agg(
            F.sum("n_uses").alias("n_uses"),
            *(expr(f"sum({sql}) AS {name}") for name, sql in metrics.items()),
        )
    )
    # Subtotals from the broadcast join have null keys. Salt them with a per-row key that never matches to avoid skew.
    salted = partial_totals.withColumn("a_id", coalesce("a_id", F.hash("row"))).fillna(
        -1, "b_id"
    )
    totals = (
        lookup_join(salted, counts.where(~is_frequent), ["a_id", "b_id"], "left")
        .groupBy("row")
        .agg(*(expr(f"sum({name} + {sql}) AS {name}") for name, sql in metrics.items()))
    )
    return (
        staged.select("row", "own")
        .join(totals, "row", "left")
        .fillna(0, list(metrics))
        .select("own.*", *metrics)
    )


def _broadcast_count_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two threshold for which at most ``max_pairs`` pairs have count >= threshold."""
    n_pairs = 0
    for n_bits, bucket_size in sorted(
        counts.groupBy(length(F.bin("count"))).agg(count("*")).collect(), reverse=True
    ):
        if (n_pairs := n_pairs + bucket_size) > max_pairs:
            return 1 << n_bits
    return 1


class _Aligner:
    """Worker-side logic for chunking texts, building fragments and converting them to alignment rows."""

    def __init__(self, a_json: str, b_model: bytes):
        self._pair = TokenizerPair(a_json, b_model)
        # Format each id as its digits plus a comma, left-padded with NUL bytes to eight bytes.
        padded_ids = (
            f"{id_},".rjust(8, "\0") for id_ in range(max(map(len, self._pair.lengths)))
        )
        self._digits = np.frombuffer("".join(padded_ids).encode(), np.uint64)

    def chunks_of(
        self, doc_batch: pa.RecordBatch, chunk_bytes: int, fan_in: int
    ) -> pa.RecordBatch:
        texts, starts, ends = zip(*self._pair.windows(doc_batch["text"], chunk_bytes))
        n = len(texts)
        height = next(height for height in range(n) if fan_in**height >= n)
        key_columns = [pa.repeat(doc_batch[name][0], n) for name in ("row", "doc_id")]
        return pa.record_batch(
            [*key_columns, range(n), [height] * n, texts, starts, ends], _CHUNK_SCHEMA
        )

    def fragments_of(self, ranges: pa.RecordBatch) -> Iterator[Fragment]:
        return self._pair.fragments(ranges["text"], ranges["start"], ranges["end"])

    def finish(
        self, doc_ids: pa.Array, doc_fragments: Iterable[Fragment]
    ) -> Iterator[pa.RecordBatch]:
        rows, n_tokens = [], 0
        for n_docs, fragment in enumerate(doc_fragments, 1):
            groups = fragment.groups()
            links = self._linked_pairs(fragment)
            counts = len(fragment.a_ids), len(fragment.b_ids), len(groups), len(links)
            rows.append(
                (
                    *counts,
                    self._spelled(fragment, groups),
                    *np.unique(links, return_counts=True),
                )
            )
            n_tokens += len(links)
            if n_tokens >= _TOKENS_PER_BATCH or n_docs == len(doc_ids):
                *columns, pairs, use_counts = zip(*rows)
                yield pa.record_batch(
                    [
                        doc_ids[n_docs - len(rows) : n_docs],
                        *columns,
                        _build_link_array(pairs, use_counts),
                    ],
                    _ALIGNED_SCHEMA,
                )
                rows, n_tokens = [], 0

    def _linked_pairs(self, fragment: Fragment) -> np.ndarray:
        """Return the id pairs of overlapping A and B tokens, each packed into an int64.

        Every overlap ends on the last byte of one of its two tokens, so only those bytes are checked.
        """
        a_lengths, b_lengths = (
            table.take(ids)
            for table, ids in zip(self._pair.lengths, (fragment.a_ids, fragment.b_ids))
        )
        a_id_by_byte = fragment.a_ids.repeat(a_lengths)
        b_id_by_byte = fragment.b_ids.repeat(b_lengths)
        is_last_byte = np.zeros(len(a_id_by_byte), bool)
        is_last_byte[a_lengths.cumsum() - 1] = is_last_byte[b_lengths.cumsum() - 1] = (
            True
        )
        last_byte_offsets = np.flatnonzero(is_last_byte)
        return (
            a_id_by_byte[last_byte_offsets].astype(np.int64) << 32
            | b_id_by_byte[last_byte_offsets]
        )

    def _spelled(self, fragment: Fragment, groups: np.ndarray) -> bytes:
        is_a = np.zeros(groups.shape, bool)
        is_a[:, 0] = True
        is_a = is_a.reshape(-1).repeat(groups.reshape(-1))
        padded_ids = np.empty(len(is_a), np.uint64)
        padded_ids[np.flatnonzero(is_a)] = self._digits.take(fragment.a_ids)
        padded_ids[np.flatnonzero(~is_a)] = self._digits.take(fragment.b_ids)
        separators = padded_ids.view(np.uint8)[7::8]
        last_indices = groups.cumsum() - 1
        separators[last_indices[::2]], separators[last_indices[1::2]] = ord("|"), ord(
            ";"
        )
        return padded_ids.tobytes().translate(None, b"\0")[:-1]


def _build_link_array(
    pairs: tuple[np.ndarray, ...], use_counts: tuple[np.ndarray, ...]
) -> pa.ListArray:
    packed_pairs = np.concatenate(pairs)
    offsets = lengths_to_offsets(list(map(len, pairs))).astype(np.int32)
    fields = {
        "a_id": packed_pairs >> 32,
        "b_id": packed_pairs & 0xFFFFFFFF,
        "n_uses": np.concatenate(use_counts),
    }
    return pa.ListArray.from_arrays(
        offsets,
        make_struct_array(
            **{name: values.astype(np.int32) for name, values in fields.items()}
        ),
    )
