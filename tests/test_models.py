"""Evaluate models and sketches on held-out terms or against exact results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from termsight.functions.weeks import feature_columns
from termsight.keys import CASE, ENROLLMENT_KEY
from termsight.models import clusters, newton, risk
from termsight.models.explanations import explain_risks
from termsight.models.linear import LinearModel
from termsight.operators.features import build_feature_table, page_view_block
from termsight.operators.score_reports import QUANTILES
from termsight.plans import diagnostics, models
from termsight.sources.schemas import SCHEMAS, SchemaError
from termsight.sources.store import TableStore
from tests.compare import run_sql, run_reference_query
from tests.rows import collect_by_key, table


@pytest.fixture(scope="module")
def training(medium_dir) -> pd.DataFrame:
    return run_reference_query("training_set", medium_dir).to_pandas()


@pytest.fixture(scope="module")
def cases(training) -> pd.DataFrame:
    return training.groupby(CASE, as_index=False).max()


@pytest.fixture(scope="module")
def new_term(medium_dir) -> pd.DataFrame:
    return run_reference_query("new_term_features", medium_dir).to_pandas()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def encode_features(df: pd.DataFrame, feature_names: list[str]) -> pd.DataFrame:
    def encode(name: str) -> pd.Series:
        if "score" in name:
            return (1 - df[name].clip(0, 1)).where(
                df[f"all_assignments_{name[-4:]}"] > 0, 0.2
            )
        return np.log1p(df[name].clip(lower=0))

    return pd.DataFrame({name: encode(name) for name in feature_names})


def minimise_log_loss(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with an L2 penalty of 0.01 and return the weights followed by the intercept."""
    penalty = np.diag([0.01] * features.shape[1] + [0])
    weights = np.zeros(features.shape[1] + 1)
    features = np.column_stack([features, np.ones(len(features))])
    for _ in range(20):
        p = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (p - labels) / len(features) + penalty @ weights
        weights -= np.linalg.solve(
            (features.T * p * (1 - p)) @ features / len(features) + penalty, gradient
        )
    return weights


def test_fitting_raises_convergence_error_at_iteration_limit(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    monkeypatch.setattr(clusters, "MAX_PASSES", 1)
    with pytest.raises(newton.ConvergenceError, match="logistic"):
        risk.fit_risk(
            spark.range(20).selectExpr("double(id) AS a", "int(id > 6) AS y"), ["a"]
        )
    with pytest.raises(newton.ConvergenceError, match="clusters"):
        models.engagement_clusters(spark, small_dir)


@pytest.fixture(scope="module")
def other_ending_dir(small_dir, tmp_path_factory) -> str:
    """Copy the sample tables, altering the last completed term so scores after week 3 are zero and all students fail."""
    directory = tmp_path_factory.mktemp("ending")
    for table_name in SCHEMAS:
        data = pq.read_table(f"{small_dir}/{table_name}.parquet")
        if table_name == "transcript_courses":
            altered_grades = pc.if_else(
                pc.equal(data["tran_yr"], 2025), pa.scalar("E"), data["grade"]
            )
            data = data.set_column(
                data.schema.get_field_index("grade"), "grade", altered_grades
            )
        if table_name == "weekly_assignments":
            after_cutoff = pc.and_(
                pc.equal(data["yrq"], 20251), pc.greater(data["week"], 3)
            ).fill_null(False)
            data = data.set_column(
                data.schema.get_field_index("score"),
                "score",
                pc.if_else(after_cutoff, 0.0, data["score"]),
            )
        pq.write_table(data, directory / f"{table_name}.parquet")
    return str(directory)


@pytest.mark.parametrize(
    ("job", "outcome", "prediction"),
    [
        (models.adverse_risk_model, "y", "risk"),
        (models.risk_horizon_backtest, "y", "risk"),
        (models.final_score_forecast, "fin_pct", "forecast"),
    ],
)
def test_held_out_term_outcomes_do_not_leak_into_predictions(
    spark, small_dir, other_ending_dir, job, outcome, prediction
):
    original, altered = (
        job(spark, data_dir).where("yrq = 20251").toPandas()
        for data_dir in (small_dir, other_ending_dir)
    )
    joined = original.merge(
        altered, on=[name for name in original if name not in (outcome, prediction)]
    )
    assert (
        len(joined) >= 0.95 * len(original)
        and (joined[f"{outcome}_x"] != joined[f"{outcome}_y"]).mean() > 0.5
    )
    np.testing.assert_allclose(
        joined[f"{prediction}_x"], joined[f"{prediction}_y"], rtol=1e-9
    )


def test_baseline_odds_times_odds_factors_equal_predicted_odds(spark):
    schema = "yrq int, user_id int, course_id int, student_key int, course string, a double, b double, y int"
    rows = [
        (1, i, 1, 1, "C_1", float(i % 4), float(i % 5), int(i % 4 + i % 5 > 3))
        for i in range(20)
    ]
    training_df = spark.createDataFrame(rows, schema)
    model = risk.fit_risk(training_df, ["a", "b"])
    explanations = explain_risks(model, training_df).toPandas()
    high_risk = explanations[explanations.user_id == 19]
    low_risk = explanations[explanations.user_id == 0]
    assert np.exp(model.baseline) * high_risk.odds_factor.prod() == pytest.approx(
        (high_risk.risk / (1 - high_risk.risk)).max()
    )
    assert low_risk.feature.tolist() == [None]


@pytest.mark.parametrize("labels", [[], [None], [1, 1]])
def test_model_trained_on_fewer_than_two_classes_predicts_valid_probability(
    spark, labels
):
    model = risk.fit_risk(
        spark.createDataFrame([(2.0, y) for y in labels], "a double, y int"), ["a"]
    )
    scoring_df = spark.createDataFrame(
        [(float("inf"),), (float("nan"),), (None,)], "a double"
    )
    assert all(
        0 < row[0] < 1
        for row in scoring_df.select(model.prediction(scoring_df)).collect()
    )
    with pytest.raises(SchemaError, match="a is missing"):
        model.prediction(scoring_df.toDF("b"))


def test_forecast_outperforms_training_mean_baseline(spark, medium_dir, output_dir):
    predictions = models.final_score_forecast(spark, medium_dir, output_dir).toPandas()
    feature_names = LinearModel.load(
        TableStore(spark, output_dir), "final_score_model"
    ).inputs
    assert len(feature_names) == 48 and feature_names == feature_columns(
        feature_names, through_week=3
    )
    final_scores = (
        run_reference_query("course_summary", medium_dir)
        .to_pandas()
        .query("0 <= fin_pct <= 1")
    )
    test_term = run_sql("SELECT max(yrq) FROM weekly_page_views", medium_dir)[0][
        0
    ].as_py()
    assert (
        len(predictions) == (final_scores.yrq == test_term).sum()
        and predictions.forecast.between(0, 1).all()
    )
    baseline = final_scores.fin_pct[final_scores.yrq < test_term].mean()
    assert np.linalg.norm(
        predictions.forecast - predictions.fin_pct
    ) <= 0.95 * np.linalg.norm(baseline - predictions.fin_pct)


def test_clusters_converge_with_lower_inertia_than_peak_period_baseline(
    spark, medium_dir, output_dir
):
    views = (
        run_reference_query("page_view_features", medium_dir)
        .to_pandas()
        .set_index(ENROLLMENT_KEY)
        .filter(regex="^views_wk")
    )
    profiles = (
        views[views.sum(axis=1) > 0]
        .pipe(lambda active: active.div(active.sum(axis=1), axis=0))
        .sort_index()
    )
    actual = (
        models.engagement_clusters(spark, medium_dir, output_dir)
        .toPandas()
        .set_index(ENROLLMENT_KEY)
        .sort_index()
    )
    assert actual.index.equals(profiles.index)

    centroids = profiles.groupby(actual.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster_no]
    )
    assert (
        len(centroids) == 4
        and (distances.argmin(axis=1) == actual.cluster_no).mean() >= 0.98
    )
    peak_periods = profiles.to_numpy().reshape(-1, 4, 3).sum(axis=2).argmax(axis=1)
    assert (actual.distance**2).sum() < (
        (profiles - profiles.groupby(peak_periods).transform("mean")) ** 2
    ).to_numpy().sum()
    patterns_df = TableStore(spark, output_dir).read("engagement_patterns")
    assert (
        collect_by_key(patterns_df, "cluster_no", "n_enrollments")
        == actual.cluster_no.value_counts().to_dict()
    )


@pytest.mark.parametrize("n_profiles", [1, 3, 4])
def test_distinct_profiles_with_same_peak_period_get_separate_clusters(
    spark, n_profiles
):
    rows = [(user_id, 10, 7, user_id % n_profiles) for user_id in range(24)]
    feed_df = table(
        spark, "weekly_page_views", "user_id course_id views_week_1 views_week_2", rows
    )
    clustered_df, _ = clusters.cluster_profiles(
        clusters.view_profiles(
            build_feature_table(page_view_block(feed_df).only("views"))
        )
    )
    cluster_by_user = collect_by_key(clustered_df, "user_id", "cluster_no")
    assert len(set(cluster_by_user.values())) == n_profiles
    assert all(
        cluster_no == cluster_by_user[user_id % n_profiles]
        for user_id, cluster_no in cluster_by_user.items()
    )


def test_approx_quantiles_have_rank_error_within_one_percent(spark, medium_dir):
    values = run_reference_query("summary_values", medium_dir).to_pandas()
    actual = diagnostics.approx_term_score_quantiles(spark, medium_dir).collect()
    assert len(actual) == values.groupby(["yrq", "measure_name"]).ngroups + 4
    for row in actual:
        group = values.x[
            (values.measure_name == row.measure_name)
            & ((row.yrq is None) | (values.yrq == row.yrq))
        ]
        assert row.n_values == len(group)
        for name, probability in QUANTILES.items():
            assert (
                (group < row[name]).mean() - 0.01
                <= probability
                <= (group <= row[name]).mean() + 0.01
            )


def test_approx_distinct_counts_are_within_five_percent(spark, messy_dir):
    expected = {
        (row["grain"], row["yrq"], row["week"]): row
        for row in run_reference_query("active_users", messy_dir).to_pylist()
    }
    actual = collect_by_key(
        diagnostics.approx_active_users(spark, messy_dir),
        "grain yrq week",
        "n_users n_courses",
    )
    assert actual == {
        key: pytest.approx((row["n_users"], row["n_courses"]), rel=0.05)
        for key, row in expected.items()
    }
