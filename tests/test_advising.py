"""Tests for the advising list, its audit and drift checks, and the persisted cohort."""

from math import log

import pandas as pd
import pytest

from termsight.keys import CASE
from termsight.models.drift import feature_drift
from termsight.plans import advising, records
from termsight.sources.store import TableStore
from tests.compare import run_reference_query
from tests.rows import collect_by_key
from tests.tiny_campus import SPRING, WINTER


def test_audit_groups_the_same_cases_by_every_attribute(spark, medium_dir, output_dir):
    actual = collect_by_key(
        advising.risk_group_audit(spark, medium_dir, output_dir),
        "attribute group_value",
        "n_cases brier roc_auc",
    )
    cases = (
        TableStore(spark, output_dir)
        .read("audited_cases")
        .select(*CASE, "y", "risk")
        .toPandas()
    )
    census = (
        run_reference_query("census_snapshot", medium_dir)
        .to_pandas()
        .query(f"yr * 10 + qtr == {cases.yrq.max()}")
    )
    groups = (
        census.groupby("student_key")[["resident", "special_program", "class_level"]]
        .max()
        .astype("Int64")
    )
    profiles = (
        run_reference_query("student_profile", medium_dir)
        .to_pandas()
        .set_index("student_key")
    )
    groups = groups.astype("string").join(
        profiles.conditional.astype("string").str.lower(), how="outer"
    )
    cases = cases.join(groups, on="student_key").fillna("unknown").assign(all="all")
    expected = {}
    for attribute in [*groups, "all"]:
        for value, group in cases.groupby(attribute):
            margins = (
                group.risk[group.y == 1].to_numpy()[:, None]
                - group.risk[group.y == 0].to_numpy()
            )
            roc_auc = (
                ((margins > 0) + (margins == 0) / 2).mean() if margins.size else None
            )
            expected[attribute, value] = pytest.approx(
                (len(group), ((group.risk - group.y) ** 2).mean(), roc_auc)
            )
    assert actual == expected


def test_feature_drift_matches_hand_computed_values(spark):
    train_df = spark.range(1, 11).selectExpr(
        "double(id) AS moved_wk01", "0D AS same_wk01"
    )
    new_df = spark.range(2).selectExpr(
        "if(id = 0, 1D, double('inf')) AS moved_wk01", "1e-12D AS same_wk01"
    )
    expected_psi = 2 * 0.4 * log(5) + 8 * (0.0001 - 0.1) * log(0.001)
    assert collect_by_key(
        feature_drift(train_df, new_df),
        "feature",
        "n_train n_new mean_train mean_new psi",
    ) == {
        "moved_wk01": pytest.approx((10, 2, 5.5, 1, expected_psi)),
        "same_wk01": (10, 2, 0, 1e-12, 0),
    }
    assert set(
        collect_by_key(
            feature_drift(train_df.limit(0), new_df), "feature", "n_train n_new psi"
        ).values()
    ) == {(0, 2, None)}


def test_student_term_features_match_hand_computed_values(spark, tiny_dir):
    columns = "n_unmet in_stem conditional prior_gpa prior_adverse n_sites early_views early_missing y"
    assert collect_by_key(
        advising.student_term_features(spark, tiny_dir), "student_key yrq", columns
    ) == {
        (1, WINTER): (2, True, True, None, 0, 2, 70, 1, 0),
        (1, SPRING): (None, False, True, 4, 0, 0, None, None, None),
        (2, WINTER): (None, False, None, None, 0, 1, 22, 3, 1),
    }


def test_interrupted_refresh_recovers_without_historical_feeds(
    spark, tiny_dir, tmp_path, output_dir, monkeypatch
):
    original_publish = TableStore.publish

    def fail_on_cohort_publish(store, name, *args, **kwargs):
        if name == "cohort":
            raise OSError("stopped for the test")
        return original_publish(store, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "publish", fail_on_cohort_publish)
        records.cohort_refresh(spark, tiny_dir, output_dir)
    for name in (
        "feed_files",
        "lms_users",
        "students",
        "transcript_courses",
        "term_records",
        "calendar_days",
    ):
        (tmp_path / f"{name}.parquet").symlink_to(f"{tiny_dir}/{name}.parquet")
    columns = "user_id previous_user_id change_type n_registrations n_current_courses n_transcript_courses"
    for _ in range(2):
        assert collect_by_key(
            records.cohort_refresh(spark, str(tmp_path), output_dir),
            "student_key",
            columns,
        ) == {
            1: (5, 10, "moved", 2, 2, 2),
            2: (20, 20, "kept", 0, 1, 4),
            3: (20, 20, "kept", 0, 0, 0),
            4: (40, None, "added", 1, 1, 1),
        }
