"""Tests that published tables stay consistent across reruns and failures."""

from pathlib import Path
from shutil import copytree
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from termsight.plans import features, new_term, records
from termsight.runtime import shared_dir, stage
from termsight.sources.store import TableStore, VerificationError
from tests.compare import assert_same_rows, run_reference_query


@pytest.fixture
def store(spark, output_dir) -> TableStore:
    return TableStore(spark, output_dir)


def terms(spark, *rows):
    return spark.createDataFrame(list(rows), "yrq int, note string")


def content(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_failed_write_preserves_previous_version(spark, store):
    store.publish("t", terms(spark, (1, "old")))
    with pytest.raises(PySparkException):
        store.publish(
            "t",
            terms(spark, (1, "new"), (2, "new")).where("assert_true(yrq = 1) IS NULL"),
        )
    with pytest.raises(VerificationError):
        store.publish("t", terms(spark, (1, "new")), expected_rows=2)
    assert content(store.read("t")) == [(1, "old")]
    store.publish("t", terms(spark, (3, "new")))
    assert content(store.read("t")) == [(3, "new")]
    assert len(store.superseded("t")) == 3 and store.folder(
        "t"
    ) not in store.superseded("t")


@pytest.mark.parametrize("partition_by", [["yrq"], []])
def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, store, partition_by
):
    store.publish("t", terms(spark, (1, "kept"), (2, "old"), (3, "old")), partition_by)
    store.replace_partitions("t", terms(spark, (2, "new"), (4, "new")), "yrq", also=[3])
    assert content(store.read("t")) == [(1, "kept"), (2, "new"), (4, "new")]


def test_append_adds_or_replaces_table_parts(spark, store):
    for note in ("kept", "old"):
        store.append("t", terms(spark, (1, note)))
    store.append(
        "t", terms(spark, (1, "new")), replacing=list(store.piece_sizes("t"))[1:]
    )
    assert content(store.read("t")) == [(1, "kept"), (1, "new")]


def test_run_deletes_only_its_own_superseded_versions(spark, store, output_dir):
    TableStore(spark, output_dir).publish(
        "t", terms(spark, (1, "earlier run")), ["yrq"]
    )
    previous_run_dir = store.folder("t")
    version_dirs = []
    for rows in [(2, "still current")], [(1, "a")], [(1, "b")], [(1, "c")]:
        store.replace_partitions("t", terms(spark, *rows), "yrq")
        store.discard_own_superseded("t")
        version_dirs.append(store.folder("t"))
    assert [Path(path).exists() for path in [previous_run_dir, *version_dirs]] == [
        True,
        True,
        False,
        True,
        True,
    ]
    assert content(store.read("t")) == [(1, "c"), (2, "still current")]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert shared_dir(session) == "hdfs:///shared"


def test_cluster_job_without_shared_dir_requires_output_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="output_dir"):
        features.assignment_panel(session, "hdfs:///campus")


@pytest.mark.parametrize("master", ["yarn", "spark://cluster:7077"])
def test_cluster_job_output_defaults_to_unique_path_in_shared_dir(
    spark, tiny_dir, monkeypatch, master
):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    first_df, second_df = (features.assignment_panel(spark, tiny_dir) for _ in range(2))
    assert first_df.count() == second_df.count() > 0
    assert all(
        f"{shared_dir(spark)}/termsight-" in path for path in first_df.inputFiles()
    )
    assert not set(first_df.inputFiles()) & set(second_df.inputFiles())


def test_job_preserves_caller_session_config(spark, small_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    features.url_features(session, small_dir)
    assert session.conf.getAll == original_conf


def test_stage_materializes_to_shared_dir_independent_of_source_and_cache(
    spark, tmp_path
):
    source_path = tmp_path / "source.txt"
    source_path.write_text("first")
    initial_files = set(Path(shared_dir(spark)).rglob("part-*"))
    staged_df = stage(spark.read.text(str(source_path)))
    source_path.write_text("later")
    spark.catalog.clearCache()
    assert set(Path(shared_dir(spark)).rglob("part-*")) - initial_files
    assert content(staged_df) == [("first",)]


def test_assignment_panel_quarantines_rows_with_null_keys(spark, messy_dir, store):
    features.assignment_panel(spark, messy_dir, store.root)
    rejected_rows = store.read("assignment_rejects").collect()
    assert len(rejected_rows) == sum(
        run_reference_query("stream_pull_volume", messy_dir)["n_keyless"].to_pylist()
    )
    assert all(
        row[row.reason.removeprefix("missing_")] is None for row in rejected_rows
    )


def test_assignment_upsert_is_idempotent(spark, small_dir, store):
    for _ in range(2):
        merged_df = new_term.assignment_upsert(spark, small_dir, store.root)
    assert_same_rows(merged_df, run_reference_query("assignment_upsert", small_dir))
    assert {
        part.partition("-")[0] for part in store.current("assignment_history").parts
    } == {"v1", "v3"}


def test_feed_ingest_is_idempotent(spark, messy_dir, store):
    for _ in range(2):
        report = new_term.ingest_term_feeds(spark, messy_dir, store.root).toPandas()
    for feed, n_loaded in report.groupby("feed").n_loaded.sum().items():
        assert store.read(f"new_term_{feed}").count() == n_loaded
    assert store.read("rejected_lines").count() == report.n_rejected.sum()


@pytest.mark.parametrize("inputs_change", [False, True])
def test_failed_extract_run_resumes_unless_inputs_changed(
    spark, small_dir, tmp_path, store, monkeypatch, inputs_change
):
    data_dir = copytree(small_dir, tmp_path / "data")
    original_publish = TableStore.publish

    def fail_on_term_transcript(self, name, *args, **kwargs):
        if name == "term_transcript":
            raise OSError("stopped for the test")
        return original_publish(self, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "publish", fail_on_term_transcript)
        records.cohort_extract_run(spark, str(data_dir), store.root)
    completed_extract_dir = store.folder("census_snapshot")
    if inputs_change:
        (data_dir / "students.parquet").touch()

    counts_df = records.cohort_extract_run(spark, str(data_dir), store.root)
    assert (store.folder("census_snapshot") != completed_extract_dir) == inputs_change
    assert_same_rows(counts_df, run_reference_query("cohort_extract_run", small_dir))
    assert_same_rows(
        store.read("term_transcript"), run_reference_query("term_transcript", small_dir)
    )
