"""Tests for new-term file ingestion, using hand-computed expected values. The malformed files are synthetic."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from termsight.keys import ENROLLMENT_KEY
from termsight.operators import feed_files
from termsight.plans import new_term
from termsight.plans.campus import TRAINING_TABLES, Campus
from termsight.plans.term_files import TermFiles
from termsight.sources.store import TableStore
from tests.compare import run_reference_query
from tests.rows import PULLED_AT, collect_by_key, table

HEADER = "yrq,user_id,course_id,week,score,pts_possible\n"


def make_feed_files(spark, *files: tuple[str, int, str]):
    """Build a feed files DataFrame from (file name, days since the first pull, file text) tuples."""
    rows = [
        (f"data-new-preds/{name}", PULLED_AT + timedelta(days), text)
        for name, days, text in files
    ]
    return feed_files.find_feed_files(
        table(spark, "feed_files", "file_path modified_at file_text", rows)
    )


def test_first_matching_path_marker_determines_feed(spark):
    names = [
        "partic-urls-for-assignments.csv",
        "page-views.csv.retry",
        "roster.csv",
        "assignments.log",
    ]
    assert collect_by_key(
        make_feed_files(spark, *[(name, 0, "") for name in names]), "file_path", "feed"
    ) == {
        "data-new-preds/partic-urls-for-assignments.csv": "assignments",
        "data-new-preds/page-views.csv.retry": "page_views",
        "data-new-preds/roster.csv": None,
    }


def test_rejected_lines_keep_line_number_reason_and_text_across_blocks(spark):
    lines = [
        "",
        HEADER.strip(),
        "1,1,1,1,5,10",
        '1,1,1,2,"5,10',
        "",
        "1,1,1",
        "1,x,1,3,5,10",
        HEADER.strip(),
    ]
    lines_df = feed_files.read_lines(
        make_feed_files(spark, ("assignments.csv", 0, "\r\n".join(lines))),
        lines_per_block=2,
    )
    assert collect_by_key(lines_df, "line_no", "reason text") == {
        3: (None, None),
        4: ("bad_quoting", lines[3]),
        6: ("wrong_field_count", lines[5]),
        7: ("bad_key", lines[6]),
        8: ("bad_key", lines[7]),
    }


def test_large_file_is_split_across_partitions(spark, like_a_cluster):
    text = HEADER + "".join(f"1,{user_id},1,1,5,10\n" for user_id in range(1000))
    lines_df = feed_files.read_lines(
        make_feed_files(spark, ("assignments.csv", 0, text)), lines_per_block=10
    )
    partition_sizes = collect_by_key(
        lines_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "task",
        "count",
    ).values()
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 300


def test_newer_file_overwrites_entire_weekly_record(spark):
    files_df = make_feed_files(
        spark,
        (
            "pull-1/assignments.csv",
            0,
            HEADER + '1,1,1,1,9,10\n1,1,1,2,"1,250",NA\n1,1,1,2,8 pts, 20 ',
        ),
        ("pull-2/assignments.csv", 7, "week,score,course_id,user_id,yrq\n1,4,1,1,1"),
    )
    current_df = feed_files.current_assignments(feed_files.read_lines(files_df))
    assert collect_by_key(current_df, "week", "score pts_possible") == {
        1: (4, None),
        2: (1250, 20),
    }


def test_restated_counts_are_not_summed(spark):
    files_df = make_feed_files(
        spark,
        ("pull-1/page-views.csv", 0, "yrq,user_id,course_id,views_week_1\n1,1,1,5"),
        (
            "pull-2/page-views.csv",
            7,
            "views_week_2,yrq,user_id,course_id,views_week_1\nunknown,1,1,1,4",
        ),
    )
    counts_df = feed_files.current_counts(feed_files.read_lines(files_df))
    assert collect_by_key(counts_df, "category week", "hits") == {
        ("views", 1): 5,
        ("views", 2): None,
    }


def test_enrollment_keys_writes_sorted_table_and_key_sets(
    spark, messy_dir, output_dir, like_a_cluster
):
    new_term.enrollment_keys(spark, messy_dir, output_dir)
    store = TableStore(spark, output_dir)
    files = sorted(Path(store.folder("enrollment_keys")).glob("*.parquet"))
    stored_keys = [
        tuple(row.values())
        for file in files
        for row in pq.read_table(file, columns=ENROLLMENT_KEY).to_pylist()
    ]
    assert len(files) > 1 and stored_keys == sorted(set(stored_keys))

    lines = run_reference_query("feed_lines", messy_dir).to_pylist()
    for table_name, column, feeds in [
        ("new_term_users", "user_id", feed_files.FEED_MARKERS),
        ("new_term_courses", "course_id", feed_files.FEED_MARKERS),
        ("new_term_terms", "yrq", ["page_views"]),
    ]:
        expected = {
            line[column] for line in lines if line["loaded"] and line["feed"] in feeds
        }
        assert collect_by_key(store.read(table_name), column, column).keys() == expected


def test_new_term_features_match_training_schema(spark, small_dir):
    campus = Campus.open(spark, small_dir, *TRAINING_TABLES)
    scoring_dtypes = campus.new_term(TermFiles(spark, small_dir)).scoring_set().dtypes
    assert scoring_dtypes == campus.training_set().dtypes[: len(scoring_dtypes)]
