"""Discover a new term's feed files, parse their lines and merge the pulls.

Each file is a row with ``file_path`` and ``modified_at``, plus either its ``file_text`` or its storage ``address``
and ``n_bytes``. Each file has its own header and may be empty, truncated or not CSV at all. Malformed content is
rejected line by line.
"""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    regexp_extract,
    size,
    struct,
    transform,
    transform_values,
    trim,
    try_element_at,
    when,
)

from termsight.functions.csv_lines import header_index, split_fields
from termsight.functions.text import (
    evaluate_once,
    extract_first_number,
    parse_decimal,
    parse_integer,
)
from termsight.functions.weeks import (
    COUNT_COLUMN,
    TERM_WEEKS,
    count_categories,
    count_column,
    weeks_through,
)
from termsight.keys import ENROLLMENT_KEY, ENROLLMENT_WEEK_KEY, has_key
from termsight.operators.assignments import latest_pulls
from termsight.operators.line_blocks import (
    LINES_PER_BLOCK,
    split_files_into_blocks,
    split_texts_into_blocks,
    explode_numbered_lines,
)
from termsight.operators.scope import Feeds
from termsight.sources.schemas import (
    ASSIGNMENT_MEASURES,
    SCHEMAS,
    URL_CATEGORIES,
    sanitize_column_names,
)

# Matches the paths of a new term's files in the object store.
NEW_TERM_PATH_PATTERN = r"(?s)data-new-preds.*csv"

# Maps each feed to the path substring that identifies its files. The first matching entry takes precedence.
FEED_MARKERS = {
    "assignments": "assignments",
    "page_views": "page-views",
    "partic_urls": "partic-urls",
}

LINEAGE_COLUMNS = ["file_path", "feed", "modified_at", "line_no"]


def find_feed_files(
    files: DataFrame, path_pattern: str = NEW_TERM_PATH_PATTERN
) -> DataFrame:
    """Return the new term's files with a ``feed`` column, which is null if the path matches no feed."""
    path = col("file_path")
    feed = coalesce(
        *[when(path.contains(marker), name) for name, marker in FEED_MARKERS.items()]
    )
    return files.filter(path.rlike(path_pattern)).withColumn("feed", feed)


def split_lines(
    feed_files: DataFrame,
    lines_per_block: int = LINES_PER_BLOCK,
    **header_exprs: Column,
) -> DataFrame:
    """Split files with a known feed into one row per data line, with its key, ``fields`` and file ``header``.

    Rejected lines have a ``reason`` and their raw ``text``. ``header_exprs`` are evaluated once per block of lines.
    """
    fields, header = col("fields"), col("header")
    key_types = SCHEMAS["weekly_assignments"]
    key_columns = [
        parse_integer(_get_field(name), key_types[name]).alias(name)
        for name in ENROLLMENT_WEEK_KEY
    ]
    reason = (
        when(fields.isNull(), "bad_quoting")
        .when(size(fields) != size(header), "wrong_field_count")
        .when(
            ~has_key(ENROLLMENT_KEY) | expr("feed = 'assignments' AND week IS NULL"),
            "bad_key",
        )
    )
    files = feed_files.filter("feed IS NOT NULL")
    blocks = (
        split_texts_into_blocks(files, lines_per_block)
        if "file_text" in files.columns
        else split_files_into_blocks(files)
    )
    return (
        explode_numbered_lines(
            blocks.withColumns(_header_positions(ENROLLMENT_WEEK_KEY) | header_exprs)
        )
        .withColumn("fields", evaluate_once(split_fields(col("text"))))
        .withColumn("key", evaluate_once(struct(*key_columns)))
        .select("*", "key.*")
        .withColumn("reason", reason)
        .withColumn("text", expr("if(reason IS NULL, null, text)"))
    )


def read_lines(
    feed_files: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Split the files with ``split_lines`` and parse each feed's declared value columns.

    A loaded line has its key and either the assignment measures or ``counts``, a map from column name to value.
    """
    header = col("header")
    is_assignment = col("feed") == "assignments"
    count_names = F.filter(
        array_distinct(header), lambda name: name.rlike(rf"(?s)^{COUNT_COLUMN}\z")
    )
    count_positions = map_from_arrays(
        count_names, transform(count_names, lambda name: header_index(header, name))
    )
    measures = [
        when(is_assignment, extract_first_number(_get_field(name))).alias(name)
        for name in ASSIGNMENT_MEASURES
    ]
    counts = transform_values(
        "count_positions",
        lambda _, position: parse_decimal(trim(get("fields", position))),
    )
    lines = split_lines(
        feed_files,
        lines_per_block,
        count_positions=count_positions,
        **_header_positions(ASSIGNMENT_MEASURES),
    )
    return lines.select(
        *LINEAGE_COLUMNS,
        *ENROLLMENT_WEEK_KEY,
        *measures,
        when(~is_assignment, counts).alias("counts"),
        "reason",
        "text",
    )


def _header_positions(names: list[str]) -> dict[str, Column]:
    return {f"{name}_position": header_index(col("header"), name) for name in names}


def _get_field(name: str) -> Column:
    """Return the trimmed field for the first column called ``name``, or null if the header has no such column."""
    return trim(get("fields", f"{name}_position"))


def loaded_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Return the valid, typed lines of one feed with their lineage columns."""
    value_columns = (
        ["week", *ASSIGNMENT_MEASURES] if feed == "assignments" else ["counts"]
    )
    return lines.filter(isnull("reason") & (col("feed") == feed)).select(
        *LINEAGE_COLUMNS, *ENROLLMENT_KEY, *value_columns
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("reason IS NOT NULL").select(*LINEAGE_COLUMNS, "reason", "text")


def load_report(feed_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the loaded and rejected lines of each feed file."""
    counts = lines.groupBy("file_path").agg(
        expr("count_if(reason IS NULL) AS n_loaded"),
        count("reason").alias("n_rejected"),
    )
    return (
        feed_files.filter("feed IS NOT NULL")
        .select("file_path", "feed")
        .join(counts, "file_path", "left")
        .fillna(0)
    )


def assignment_pulls(lines: DataFrame) -> DataFrame:
    """Convert assignment lines to the historical feed schema, taking the maximum per enrollment, week and pull time."""
    return (
        loaded_lines(lines, "assignments")
        .groupBy(*ENROLLMENT_WEEK_KEY, col("modified_at").alias("pulled_at"))
        .agg(*[F.max(name).alias(name) for name in ASSIGNMENT_MEASURES])
    )


def current_assignments(lines: DataFrame) -> DataFrame:
    """Return the record from the latest file for each enrollment and week."""
    return latest_pulls(assignment_pulls(lines))


def current_counts(lines: DataFrame) -> DataFrame:
    """Return page-view and URL counts in long format. Pulls restate earlier weeks, so the maximum is kept."""
    name_pattern = rf"(?s)^{COUNT_COLUMN}\z"
    return (
        lines.filter("reason IS NULL AND feed <> 'assignments'")
        .select("feed", *ENROLLMENT_KEY, explode("counts").alias("name", "hits"))
        .groupBy("feed", *ENROLLMENT_KEY, "name")
        .agg(F.max("hits").alias("hits"))
        .select(
            "feed",
            *ENROLLMENT_KEY,
            regexp_extract("name", name_pattern, 1).alias("category"),
            regexp_extract("name", name_pattern, 2).cast("int").alias("week"),
            "hits",
        )
    )


def lines_to_feeds(
    lines: DataFrame, url_categories: Iterable[str] = URL_CATEGORIES
) -> Feeds:
    """Convert staged lines to the historical feed schemas, so that the same operators can build their features.

    The URL feed includes ``url_categories`` and any other categories found in the files.
    """

    def to_wide_format(feed: str, categories: list[str]) -> DataFrame:
        names = sanitize_column_names(
            count_column(*pair)
            for pair in product(categories, weeks_through(TERM_WEEKS))
        )
        count_columns = [
            try_element_at("counts", lit(name)).alias(sanitized)
            for name, sanitized in names.items()
        ]
        return (
            loaded_lines(lines, feed)
            .filter("size(counts) > 0")
            .select(*ENROLLMENT_KEY, *count_columns)
        )

    name_rows = (
        loaded_lines(lines, "partic_urls")
        .select(explode(map_keys("counts")))
        .distinct()
        .collect()
    )
    discovered = sanitize_column_names(count_categories(row[0] for row in name_rows))
    return Feeds(
        assignments=assignment_pulls(lines),
        page_views=to_wide_format("page_views", ["views"]),
        url_counts=to_wide_format(
            "partic_urls",
            [
                *discovered,
                *(name for name in url_categories if name not in discovered.values()),
            ],
        ),
    )


def merge_assignments(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert assignments: insert new weeks and update existing ones that have a strictly later pull.

    Both inputs must have one row per enrollment and week. ``merge_action`` records how a row has changed since
    the initial load.
    """
    joined = existing.alias("old").join(
        incoming.alias("new"), ENROLLMENT_WEEK_KEY, "full"
    )
    use_new = "(old.pulled_at IS NULL OR new.pulled_at > old.pulled_at)"
    action_expr = f"""CASE WHEN old.pulled_at IS NULL THEN 'inserted'
                      WHEN {use_new} AND merge_action = 'kept' THEN 'updated'
                      ELSE merge_action END AS merge_action"""
    value_exprs = [
        f"if({use_new}, new.{name}, old.{name}) AS {name}"
        for name in [*ASSIGNMENT_MEASURES, "pulled_at"]
    ]
    return joined.selectExpr(*ENROLLMENT_WEEK_KEY, *value_exprs, action_expr)
