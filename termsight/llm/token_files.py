"""Store a tokenized corpus as a single random-access stream of token ids, each of which can be decoded on its own.

::

    <folder>/segments/*.parquet   one row per group of whole documents, with the ids as directly addressable codes
    <folder>/manifest.json        start offset of each partition in the stream; written last

Parquet is only a container and does not compress the codes. It lets Spark write to any storage backend and commit
each task exactly once, regardless of retries.
"""

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termsight.llm import dac
from termsight.llm.columns import text_or_empty
from termsight.llm.pieces import PieceEncoder, read_tokenizer
from termsight.llm.tasks import (
    CACHE_SLICE_BYTES,
    WorkerLocal,
    lengths_to_offsets,
    iter_slices,
)
from termsight.operators.ordering import long_array
from termsight.runtime import stage
from termsight.sources.filesystem import FileSystem

FORMAT = "directly-addressable-tokens/1"
SEGMENT_TOKENS = 1 << 16
ROW_GROUP_BYTES = 8 << 20
MAX_SEGMENTS_IN_FILTER = 1_000

# ``offset`` is the segment's token offset within its partition; ``lengths`` holds the token count of each document.
_SEGMENT_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    f"levels array<struct<{dac.LEVEL_FIELDS}>>"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    segment_tokens: int = SEGMENT_TOKENS,
) -> "TokenFiles":
    """Tokenize each text in full, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Null or empty text produces only the end id. Every row is written: rows with the same ``doc_id`` are ordered by
    text hash, and rows with a null ``doc_id`` come last. Other columns are ignored, and empty input produces an empty
    stream. ``folder`` must not already contain token files.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError(f"end_id must be a token id, not {end_id}")
    spark = docs.sparkSession
    encoder = WorkerLocal(
        spark, PieceEncoder.of_library, read_tokenizer(tokenizer_path)
    )
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in iter_slices(batches, CACHE_SLICE_BYTES):
            segments = list(
                _segments(
                    batch["doc_id"],
                    encoder.get().of_texts(batch["text"]),
                    end_id,
                    segment_tokens,
                )
            )
            for segment in segments:
                segment.update(part=TaskContext.get().partitionId(), offset=offset)
                offset += segment["n_tokens"]
            yield pa.RecordBatch.from_pylist(segments, schema)

    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    (
        docs.select(
            col("doc_id").cast("bigint"), "text", xxhash64("text").alias("text_hash")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", text_or_empty().alias("text"))
        .mapInArrow(encode_partition, _SEGMENT_SCHEMA)
        .write.options(
            **{
                "parquet.block.size": ROW_GROUP_BYTES,
                "parquet.enable.dictionary": False,
            }
        )
        .parquet(f"{folder}/segments", compression="none")
    )
    sizes = dict(
        _read_segments(spark, folder).groupBy("part").sum("n_tokens").collect()
    )
    starts = list(
        accumulate(
            (sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    manifest = {
        "format": FORMAT,
        "end_id": end_id,
        "part_starts": starts[:-1],
        "n_tokens": starts[-1],
    }
    FileSystem(spark, folder).create_text(
        f"{folder}/manifest.json", json.dumps(manifest)
    )
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for the completed output of ``write_token_files``."""

    def __init__(self, spark: SparkSession, folder: str):
        manifest = json.loads(
            FileSystem(spark, folder).read_text(f"{folder}/manifest.json")
        )
        if manifest["format"] != FORMAT:
            raise ValueError(f"{folder} holds {manifest['format']}, not {FORMAT}")
        self.n_tokens: int = manifest["n_tokens"]
        self.end_id: int = manifest["end_id"]
        start = get(long_array(manifest["part_starts"]), "part") + col("offset")
        self._segments = _read_segments(spark, folder).withColumn("start", start)

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` in the stream, ``n_tokens`` and ``ids``, including the end id.

        If ``packed`` is true, ``ids`` is a binary column of little-endian unsigned 32-bit integers instead of an array.
        """

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in _iter_segments(batches):
                ids = dac.decode_all(segment["levels"], segment["n_tokens"]).astype(
                    "<i4"
                )
                offsets = lengths_to_offsets(segment["lengths"])
                if packed:
                    ids_per_doc = pa.array(
                        [chunk.tobytes() for chunk in np.split(ids, offsets[1:-1])],
                        pa.binary(),
                    )
                else:
                    ids_per_doc = pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids
                    )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                        "start": segment["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ids_per_doc,
                    }
                )

        ids_type = "binary" if packed else "array<int>"
        return self._segments.mapInArrow(
            decode_documents,
            f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position`` and ``token_id`` for each distinct ``position`` within the stream.

        If the positions fall in only a few segments, a pushed-down filter limits the scan to their row groups.
        """

        def look_up_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in _iter_segments(batches):
                requested_positions = np.array(segment["positions"], np.int64)
                ids = dac.decode_at(
                    segment["levels"], requested_positions - segment["start"]
                )
                yield pa.record_batch(
                    {"position": requested_positions, "token_id": ids.astype(np.int32)}
                )

        pages_df = self._segments.selectExpr(
            "part",
            "offset",
            "start",
            "n_tokens",
            f"explode(sequence(start div {SEGMENT_TOKENS}, (start + n_tokens - 1) div {SEGMENT_TOKENS})) AS page",
        )
        requests_df = stage(
            positions.selectExpr("bigint(position) AS position")
            .distinct()
            .withColumn("page", expr(f"position div {SEGMENT_TOKENS}"))
            .join(pages_df, "page")
            .where("position >= start AND position < start + n_tokens")
            .groupBy("part", "offset")
            .agg(collect_list("position").alias("positions"))
        )
        segments_df = self._segments.select("part", "offset", "start", "levels")
        n_requested_segments = requests_df.count()
        if n_requested_segments <= MAX_SEGMENTS_IN_FILTER:
            partitions, offsets = requests_df.agg(
                collect_set("part"), collect_set("offset")
            ).first()
            segments_df = segments_df.where(
                col("part").isin(partitions) & col("offset").isin(offsets)
            )
        return segments_df.join(requests_df, ["part", "offset"]).mapInArrow(
            look_up_tokens, "position bigint, token_id int"
        )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _segments(
    doc_ids: pa.Array, ids: pa.ListArray, end_id: int, segment_tokens: int
) -> Iterator[dict]:
    """Yield one encoded segment per group of documents that start in the same block of ``segment_tokens`` tokens."""
    stream = np.insert(ids.values.to_numpy(), ids.offsets.to_numpy()[1:], end_id)
    lengths = ids.value_lengths().to_numpy() + 1
    offsets = lengths_to_offsets(lengths)
    boundaries = [
        *np.unique(offsets[:-1] // segment_tokens, return_index=True)[1].tolist(),
        len(lengths),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield {
            "n_tokens": int(offsets[end] - offsets[start]),
            "doc_ids": doc_ids[start:end].to_pylist(),
            "lengths": lengths[start:end].tolist(),
            "levels": [
                level._asdict()
                for level in dac.encode(stream[offsets[start] : offsets[end]])
            ],
        }


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in iter_slices(batches):
        for segment in batch.to_pylist():
            yield segment | {
                "levels": [dac.Level(**level) for level in segment["levels"]]
            }
