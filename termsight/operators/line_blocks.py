"""Split files with a header line into blocks of numbered lines that tasks can parse independently.

Each block has its file's columns, ``header`` (an array of column names), ``lines``, and ``before`` (the number of
preceding lines in the file). Lines end with LF or CRLF, and the header is the first non-empty line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    get,
    inline,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    split,
    try_element_at,
    when,
    zeroifnull,
)

from termsight.functions.csv_lines import column_names
from termsight.sources.text_blocks import (
    BLOCK_KEY,
    preceding_blocks_window,
    read_text_blocks,
)

LINES_PER_BLOCK = 2_000

_LINE_END = r"\r?\n"
_EMPTY_LINES = rf"^(?:{_LINE_END})*+"


def split_texts_into_blocks(
    files: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Split whole-file rows (``file_path``, ``file_text``) into blocks and repartition them across tasks."""
    blocks_expr = f"""transform(sequence(header_no, size(lines), {lines_per_block}),
                           before -> struct(before AS before, slice(lines, before + 1, {lines_per_block}) AS lines))"""
    return (
        files.withColumns(
            {
                "lines": split("file_text", _LINE_END),
                "header_no": _first_non_empty_line_no("file_text"),
            }
        )
        .withColumn("header", column_names(try_element_at("lines", col("header_no"))))
        .select(*files.drop("file_text").columns, "header", inline(expr(blocks_expr)))
        .repartition("file_path", "before")
    )


def split_files_into_blocks(files: DataFrame) -> DataFrame:
    """Split the files in a listing (``address``, ``n_bytes``) into blocks, reading only a few byte ranges per task.

    A first pass records each range's line count and first line. Prefix aggregates over these give every range its
    line offset and header. That pass skips each file's last range, so a small file is read only once.
    """
    blocks = read_text_blocks(files)
    first_line = regexp_extract("text", rf"{_EMPTY_LINES}((?:[^\r\n]++|\r(?!\n))*+)", 1)
    block_stats = blocks.fetch(blocks.index.filter("NOT is_last")).select(
        *BLOCK_KEY,
        regexp_count("text", lit("\n")).alias("n_lines"),
        first_line.alias("first_line"),
    )
    block_metadata = (
        blocks.index.select(BLOCK_KEY)
        .join(block_stats, BLOCK_KEY, "left")
        .select(
            *BLOCK_KEY,
            zeroifnull(F.sum("n_lines").over(preceding_blocks_window())).alias(
                "before"
            ),
            first(nullif("first_line", lit("")), ignorenulls=True)
            .over(preceding_blocks_window())
            .alias("header"),
        )
    )
    header_no = when(isnull("header"), _first_non_empty_line_no("text")).otherwise(0)
    local_header = get("lines", col("header_no") - 1)
    return (
        blocks.with_text(block_metadata)
        .withColumns({"lines": split("text", _LINE_END), "header_no": header_no})
        .select(
            *files.columns,
            column_names(coalesce("header", local_header)).alias("header"),
            expr("before + header_no AS before"),
            expr("slice(lines, header_no + 1, size(lines)) AS lines"),
        )
    )


def explode_numbered_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per non-empty line, with its ``text`` and 1-based ``line_no`` in the file."""
    return (
        blocks.select(
            *blocks.drop("lines").columns, posexplode("lines").alias("position", "text")
        )
        .filter("text <> ''")
        .withColumn("line_no", expr("bigint(before) + position + 1"))
    )


def _first_non_empty_line_no(text_col: str) -> Column:
    return regexp_count(regexp_extract(text_col, _EMPTY_LINES, 0), lit("\n")) + 1
