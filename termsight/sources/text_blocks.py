"""Split text files of any size into line-aligned blocks so that tasks can read one file in parallel.

Parsing a line depends on the lines before it: its line number, its header and whether it is inside quotes. A reader
therefore summarizes each block in a narrow row, scans those rows in file order, and rereads the blocks together with
the scan results. Only the summaries are shuffled, not the text.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring_index,
    zeroifnull,
)

from termsight.operators.joins import broadcast_if_small
from termsight.runtime import parallel_map, shared_dir, create_small_dataframe, stage
from termsight.session import get_size_setting_bytes
from termsight.sources import task_files
from termsight.sources.filesystem import FileSystem

BLOCK_BYTES = 2 << 20
# Estimated cost of opening a file, expressed in bytes read.
OPEN_COST_BYTES = 64 << 10
LINES_PER_SCANNED_BLOCK = 5_000

BLOCK_KEY = ["address", "block"]

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_COMPRESSED_FILE_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_HIDDEN_FILE_PATTERN = r"/[_.][^/]*$|\._COPYING_$"
_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class TextBlocks:
    """Line-aligned blocks of a set of text files.

    ``index`` has one row per block: the file's columns, ``block`` (its sort key within the file), and the flags
    ``is_first`` and ``is_last``, which may be false when unknown. ``fetch`` adds a ``text`` column to index rows.
    """

    index: DataFrame
    fetch: Callable[[DataFrame], DataFrame]

    def with_text(self, blocks: DataFrame) -> DataFrame:
        """Join ``blocks`` to the index on ``BLOCK_KEY`` and add each block's ``text``."""
        return self.fetch(self.index.join(blocks, BLOCK_KEY))


def file_order_window() -> WindowSpec:
    """Return a window over each file's block summaries in order, about half a million rows per terabyte."""
    return Window.partitionBy("address").orderBy("block")


def cumulative_blocks_window() -> WindowSpec:
    return file_order_window().rowsBetween(Window.unboundedPreceding, 0)


def preceding_blocks_window() -> WindowSpec:
    return file_order_window().rowsBetween(Window.unboundedPreceding, -1)


def read_text_blocks(files: DataFrame, decompress: bool = False) -> TextBlocks:
    """Split files (``address``, ``n_bytes``) into blocks, skipping empty files and replacing invalid UTF-8.

    Tasks read their own byte ranges, so neither the file list nor the content passes through the driver. Compressed
    files cannot be read by range, so with ``decompress`` a single task first extracts each to the shared directory.
    Filesystems and codecs that only Hadoop supports fall back to Spark's text source, which also strips a byte order
    mark and terminates every line. Those blocks are staged.
    """
    spark = files.sparkSession
    files = files.filter("n_bytes > 0")
    is_compressed = lit(decompress) & col("address").rlike(_COMPRESSED_FILE_PATTERN)
    sample_uri, n_compressed, needs_hadoop, *size_stats = files.agg(
        F.min("address"),
        count_if(is_compressed),
        bool_or(
            is_compressed
            & ~substring_index("address", ".", -1).isin(*task_files.CODECS)
        ),
        *_file_size_aggregates("n_bytes"),
    ).first()
    if (
        needs_hadoop
        or sample_uri
        and not task_files.can_open(sample_uri)
        or n_compressed
        and not _can_open_shared_dir(spark)
    ):
        return TextBlocks(_scan_with_spark(files, decompress), lambda blocks: blocks)

    text_files = files.filter(~is_compressed).withColumn(
        "content", struct("address", "n_bytes")
    )
    if n_compressed:
        text_files = text_files.unionByName(
            _decompress_files(
                files.filter(is_compressed),
                min(n_compressed, _estimate_task_count(spark, *size_stats)),
            )
        )
        size_stats = text_files.agg(*_file_size_aggregates("content.n_bytes")).first()
    return _split_into_byte_ranges(
        text_files.filter("content.n_bytes > 0"),
        _estimate_task_count(spark, *size_stats),
    )


def _file_size_aggregates(size_col: str) -> tuple[Column, Column]:
    return count("*"), zeroifnull(F.sum(size_col))


def _block_bytes(spark: SparkSession) -> int:
    return min(BLOCK_BYTES, get_size_setting_bytes(spark, _MAX_PARTITION_BYTES_SETTING))


def _estimate_task_count(spark: SparkSession, n_files: int, n_bytes: int) -> int:
    """Return a task count that uses all cores, given enough blocks, and respects the partition size limit."""
    n_blocks = n_files + n_bytes // _block_bytes(spark)
    min_partitions = (n_bytes + n_files * OPEN_COST_BYTES) / max(
        get_size_setting_bytes(spark, _MAX_PARTITION_BYTES_SETTING), BLOCK_BYTES
    )
    return max(
        min(n_blocks, spark.sparkContext.defaultParallelism),
        math.ceil(min_partitions),
        1,
    )


def _split_into_byte_ranges(text_files: DataFrame, n_tasks: int) -> TextBlocks:
    """Split files into byte-range blocks. The ``content`` column holds the URI and size of the uncompressed text."""
    block_size = _block_bytes(text_files.sparkSession)
    content = col("content")
    text = _read_range(
        content["address"], col("block"), col("block") + block_size, content["n_bytes"]
    )
    ranges = text_files.withColumn(
        "block", explode(expr(f"sequence(0L, content.n_bytes - 1, {block_size}L)"))
    )
    return TextBlocks(
        ranges.selectExpr(
            "*",
            "block = 0 AS is_first",
            f"block + {block_size} >= content.n_bytes AS is_last",
        ),
        lambda blocks: blocks.repartition(n_tasks).withColumn("text", text),
    )


def _shared_dir_uri(spark: SparkSession) -> str:
    return FileSystem(spark, shared_dir(spark)).qualified(shared_dir(spark))


def _can_open_shared_dir(spark: SparkSession) -> bool:
    return task_files.can_open(_shared_dir_uri(spark))


def _decompress_files(files: DataFrame, n_tasks: int) -> DataFrame:
    """Decompress files into the shared directory and add a ``content`` column with each output's URI and size."""
    output_dir = f"{_shared_dir_uri(files.sparkSession)}/unpacked-{uuid4().hex}"

    def decompress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for uri in (uri for batch in batches for uri in batch.to_pylist()):
            output_uri, n_bytes = task_files.decompress_file(uri, output_dir)
            yield pa.array([{"address": output_uri, "n_bytes": n_bytes}])

    content = arrow_udf(
        decompress, "address string, n_bytes bigint"
    ).asNondeterministic()("address")
    return stage(files.repartition(n_tasks).withColumn("content", content))


def _read_range(*range_cols: Column) -> Column:
    def read(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for block in zip(*(column.to_pylist() for column in columns)):
                yield pa.array([task_files.read_lines_in_range(*block)], pa.binary())

    # Marked nondeterministic so that a filter on the text never makes Spark read it twice.
    return make_valid_utf8(
        arrow_udf(read, "binary").asNondeterministic()(*range_cols).cast("string")
    )


def _scan_with_spark(files: DataFrame, decompress: bool) -> DataFrame:
    """Build blocks from Spark's input splits, ordering lines by split offset and a monotonically increasing ID."""
    spark = files.sparkSession
    paths = _scannable_paths(
        files,
        (
            _HIDDEN_FILE_PATTERN
            if decompress
            else f"{_HIDDEN_FILE_PATTERN}|{_COMPRESSED_FILE_PATTERN}"
        ),
    )
    lines = spark.read.text(
        [_GLOB_CHARACTERS.sub(r"\\\g<0>", path) for path in paths.values()],
        lineSep="\n",
    )
    sorted_lines = sort_array(collect_list(struct("serial", "value")))["value"]
    blocks = (
        lines.selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "monotonically_increasing_id()",
            "value",
        )
        .toDF("url", "split", "serial", "value")
        .groupBy("url", "split", expr(f"serial div {LINES_PER_SCANNED_BLOCK} AS run"))
        .agg(
            make_valid_utf8(concat(array_join(sorted_lines, "\n"), lit("\n"))).alias(
                "text"
            )
        )
        .selectExpr(
            "url_decode(replace(url, '+', '%2B')) AS scanned",
            "struct(split, run) AS block",
            "text",
        )
    )
    file_metadata = files.join(
        create_small_dataframe(
            spark, list(paths.items()), "address string, scanned string"
        ),
        "address",
    )
    file_blocks = blocks.join(
        broadcast_if_small(file_metadata, len(paths)), "scanned"
    ).drop("scanned")
    return stage(file_blocks).withColumns(
        {"is_first": lit(False), "is_last": lit(False)}
    )


def _scannable_paths(files: DataFrame, copy_pattern: str) -> dict[str, str]:
    """Map each file's URI to the path that Spark should scan.

    Spark would skip or misread files matching ``copy_pattern``, so copy them to the shared directory under plain names.
    """
    spark = files.sparkSession
    uris = [row.address for row in files.select("address").collect()]
    staging_dir, filesystem = f"{shared_dir(spark)}/visible-{uuid4().hex}", FileSystem(
        spark, uris[0]
    )
    staging_dir = FileSystem(spark, staging_dir).qualified(staging_dir)
    copies = {
        uri: f"{staging_dir}/{index}"
        for index, uri in enumerate(uris)
        if re.search(copy_pattern, uri)
    }
    parallel_map(spark, lambda uri: filesystem.copy(uri, copies[uri]), copies)
    return {uri: copies.get(uri, uri) for uri in uris}
