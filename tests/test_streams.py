"""Tests that streaming results are the same regardless of micro-batch boundaries and restarts."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import explode, expr, lit

from termsight.plans import streams
from termsight.plans.campus import IDENTITY_TABLES
from termsight.sources.store import TableStore
from termsight.sources.tables import FILES_PER_BATCH_SETTING
from termsight.streaming import activity, assignments, running_table
from termsight.streaming.running_totals import ROWS_PER_PAGE
from tests.compare import assert_same_rows, run_reference_query
from tests.measured import count_scanned_rows
from tests.rows import PULLED_AT, collect_by_key, table

STREAMED_TABLES = {
    "stream_course_totals": ["weekly_assignments"],
    "stream_missing_work_alerts": IDENTITY_TABLES,
    "stream_pull_volume": ["weekly_assignments"],
    "stream_course_week_views": ["weekly_page_views"],
    "stream_activity_merge": ["weekly_page_views", "weekly_url_counts"],
    "stream_feed_files": ["feed_files"],
}


def write_table_slice(
    source_dir: str, target_dir: Path, table_name: str, part: int, of: int
) -> None:
    """Write every `of`-th row of a table, starting at index `part`, to a new Parquet file."""
    source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    table_dir = target_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        source_table.take(list(range(part, len(source_table), of))),
        table_dir / f"part-{part}.parquet",
    )


def test_stream_can_start_with_empty_source_dir(spark, small_dir, tmp_path, output_dir):
    (tmp_path / "weekly_page_views.parquet").mkdir()
    assert streams.stream_course_week_views(spark, str(tmp_path), output_dir).isEmpty()
    write_table_slice(small_dir, tmp_path, "weekly_page_views", 0, of=1)
    result_df = streams.stream_course_week_views(spark, str(tmp_path), output_dir)
    assert_same_rows(
        result_df, run_reference_query("stream_course_week_views", small_dir)
    )


def test_missing_source_dir_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streams.stream_course_week_views(spark, str(tmp_path))


def test_failure_between_state_and_summary_writes_does_not_double_count(
    spark, messy_dir, tmp_path, output_dir, configure, monkeypatch
):
    configure({FILES_PER_BATCH_SETTING: 1})
    monkeypatch.setattr(running_table, "MAX_PIECES", 2)
    for part in range(4):
        write_table_slice(messy_dir, tmp_path, "weekly_assignments", part, of=4)
    original_append = TableStore.append

    def fail_on_summary_write(store, name, *args, **kwargs):
        if name == assignments.PULL_VOLUME.change_table:
            raise OSError("stopped for the test")
        return original_append(store, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "append", fail_on_summary_write)
        streams.stream_pull_volume(spark, str(tmp_path), output_dir)
    resumed_df = streams.stream_pull_volume(spark, str(tmp_path), output_dir)
    assert_same_rows(resumed_df, run_reference_query("stream_pull_volume", messy_dir))
    assert (
        len(TableStore(spark, output_dir).piece_sizes(assignments.PULL_COUNTS.table))
        <= 2
    )


def test_alerts_reflect_identity_links_changed_or_added_between_runs(
    spark, tmp_path, output_dir
):
    def append_rows(name: str, columns: str, rows: list[tuple], **constants) -> None:
        table(spark, name, columns, rows, **constants).coalesce(1).write.parquet(
            f"{tmp_path}/{name}.parquet", "append"
        )

    def run_alert_stream(store_dir: str) -> dict:
        return collect_by_key(
            streams.stream_missing_work_alerts(spark, str(tmp_path), store_dir),
            "user_id",
            "student_key",
        )

    active_account = {"status": "active", "created_by_sis": True}
    missing_work = {"course_id": 1, "week": 1, "statusmissing": 3}
    append_rows(
        "students", "student_key login", [(1, "ann"), (2, "bo")], last_yr_enrolled=2024
    )
    append_rows(
        "lms_users", "user_id login_id", [(30, "ann"), (31, "ann")], **active_account
    )
    append_rows("weekly_page_views", "", [])
    append_rows("weekly_url_counts", "", [])
    append_rows("weekly_assignments", "user_id", [(31,), (40,)], **missing_work)
    assert run_alert_stream(output_dir) == {31: 1}

    append_rows("weekly_assignments", "user_id", [(30,)], **missing_work)
    append_rows("lms_users", "user_id login_id", [(40, "bo")], **active_account)
    assert (
        run_alert_stream(output_dir)
        == run_alert_stream(f"{output_dir}-unbroken")
        == {30: 1, 40: 2}
    )


@pytest.mark.parametrize("n_enrollments", [5_000, 50_000])
def test_single_row_batch_write_volume_is_independent_of_state_size(
    spark, output_dir, monkeypatch, n_enrollments
):
    monkeypatch.setattr(running_table, "MAX_PIECES", 3)
    store = TableStore(spark, output_dir)
    totals = assignments.COURSE_TOTALS
    pull_df = assignments.scored_pulls(
        table(
            spark, "weekly_assignments", "user_id course_id week score", [(0, 1, 1, 5)]
        )
    )
    totals.absorb(
        store,
        pull_df.withColumn(
            "user_id", explode(expr(f"sequence(0L, {n_enrollments - 1})"))
        ),
        0,
    )
    initial_files = set(Path(output_dir).rglob("*.parquet"))
    for week in (2, 3, 4):
        totals.absorb(store, pull_df.withColumn("week", lit(week)), batch_id=week)

    # Three batches write 1 state and 1 summary row each; compacting the first two adds 2 state rows and 1 summary row.
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(Path(output_dir).rglob("*.parquet")) - initial_files
        )
        == 9
    )
    assert collect_by_key(
        totals.read(store).groupBy("total_score").count(), "total_score", "count"
    ) == {
        5: n_enrollments - 1,
        20: 1,
    }


def test_alerts_are_raised_updated_and_retracted(spark, output_dir, monkeypatch):
    monkeypatch.setattr(running_table, "MAX_PIECES", 2)
    store = TableStore(spark, output_dir)
    alerts = assignments.missing_work_alerts(
        spark.createDataFrame([(1, 100)], "user_id bigint, student_key bigint")
    )
    steps = [
        ([(1, 1, 2), (2, 1, 5)], {}),
        ([(1, 3, 1), (1, 3, 1)], {100: (3, 3)}),
        ([(1, 2, 2), (1, 4, 9)], {100: (2, 5)}),
        ([(1, 1, 0), (1, 2, None)], {}),
        ([(2, 2, 1)], {}),
    ]
    for batch_id, (rows, expected) in enumerate(steps):
        pulled_at = PULLED_AT + timedelta(days=batch_id)
        batch_df = table(
            spark,
            "weekly_assignments",
            "user_id week statusmissing",
            rows,
            course_id=10,
            pulled_at=pulled_at,
        )
        alerts.absorb(store, assignments.early_missing_pulls(batch_df), batch_id)
        assert (
            collect_by_key(alerts.read(store), "student_key", "alert_week n_missing")
            == expected
        )


def test_single_row_batch_in_large_course_prunes_state_scan_and_is_idempotent(
    spark, output_dir
):
    store = TableStore(spark, output_dir)
    views = activity.COURSE_WEEK_VIEWS
    single_row_df = table(
        spark, "weekly_page_views", "user_id course_id views_week_1", [(7, 1, 2)]
    )
    views.absorb(
        store,
        single_row_df.withColumn("user_id", explode(expr("sequence(1L, 200000)"))),
        0,
    )
    for _ in range(2):
        views.absorb(
            store,
            single_row_df.withColumns(
                {"views_week_1": lit(5.0), "views_week_2": lit(4.0)}
            ),
            1,
        )
        prior_state_df, _ = activity.ENROLLMENT_VIEWS.before_and_arrived(store)
        assert 1 <= count_scanned_rows(
            prior_state_df
        ) <= 2 * ROWS_PER_PAGE and collect_by_key(
            prior_state_df, "user_id", "views_week_1"
        ) == {
            7: 2
        }
        assert collect_by_key(
            views.read(store).filter("week <= 3"),
            "week",
            "n_enrollments n_active total_views",
        ) == {
            1: (200_000, 200_000, 400_003),
            2: (200_000, 1, 4),
            3: (200_000, 0, 0),
        }
    _, delta_part = store.parts(views.change_table)
    assert collect_by_key(
        store.read(views.change_table, [delta_part]), "week", "n_active total_views"
    ) == {1: (0, 3), 2: (1, 4)}


def test_late_pull_on_high_volume_day_prunes_state_scan(spark, output_dir):
    store = TableStore(spark, output_dir)
    volume = assignments.PULL_VOLUME
    pulls_df = table(
        spark, "weekly_assignments", "user_id course_id week", [(7, 1, 1), (7, 2, None)]
    )
    large_batch_df = pulls_df.filter("week = 1").withColumn(
        "user_id", explode(expr("sequence(1L, 200000)"))
    )
    for batch_id, batch_df in enumerate([large_batch_df, pulls_df, pulls_df]):
        volume.absorb(store, assignments.pull_events(batch_df), batch_id)
    assert (
        count_scanned_rows(assignments.PULL_COUNTS.before_and_arrived(store)[0])
        <= 4 * ROWS_PER_PAGE
    )
    assert collect_by_key(
        volume.read(store), "n_rows", "n_keyless n_repeats n_courses"
    ) == {200_004: (2, 2, 2)}
