"""Incremental activity summary of a new term's feed files, updated as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from termsight.functions.numbers import total
from termsight.keys import ENROLLMENT_KEY
from termsight.operators.feed_files import find_feed_files, read_lines, rejected_lines
from termsight.runtime import stage
from termsight.sources.store import TableStore
from termsight.streaming.running_table import IncrementalTable, append_segment

QUARANTINE_TABLE = "stream_rejected_lines"


def load_batch(store: TableStore, files: DataFrame, batch_id: int) -> DataFrame:
    """Quarantine a batch's rejected lines and return its valid cells as the input for ``FEED_ACTIVITY``.

    A cell is a row holding one week of assignments or one count column for an enrollment.
    """
    lines = stage(read_lines(find_feed_files(files)))
    append_segment(store, QUARANTINE_TABLE, rejected_lines(lines), batch_id=batch_id)
    return lines.filter("reason IS NULL").selectExpr(
        *ENROLLMENT_KEY,
        "feed",
        "if(feed = 'assignments', week, null) AS week",
        "explode_outer(counts) AS (count_name, hits)",
        "score",
        "statusmissing",
        "modified_at",
    )


def _current_cells(cells: DataFrame) -> DataFrame:
    # Structs compare field by field with nulls first, so max() picks the largest value from the latest file.
    latest_values = [
        expr(f"max(struct(modified_at, {name})).{name} AS {name}")
        for name in ("score", "statusmissing")
    ]
    return cells.groupBy(*ENROLLMENT_KEY, "feed", "week", "count_name").agg(
        F.max("hits").alias("hits"),
        *latest_values,
        F.max("modified_at").alias("modified_at"),
    )


def _activity_summary(cells: DataFrame) -> DataFrame:
    return cells.groupBy(ENROLLMENT_KEY).agg(
        count("week").alias("n_weeks"),
        total("score").alias("total_score"),
        total("statusmissing").alias("total_missing"),
        total(expr("if(feed = 'page_views', hits, null)")).alias("total_views"),
        total(expr("if(feed = 'partic_urls', hits, null)")).alias("total_url_hits"),
        F.max("modified_at").alias("last_modified"),
    )


FEED_ACTIVITY = IncrementalTable(
    "stream_feed_files", _current_cells, _activity_summary, ENROLLMENT_KEY
)
