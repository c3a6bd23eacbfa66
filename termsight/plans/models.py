"""Jobs that fit models, evaluate them on later terms and score the new term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termsight.functions.weeks import EARLY_WEEKS, feature_columns
from termsight.keys import CASE, ENROLLMENT_KEY
from termsight.models import clusters, difficulty, forecast, risk, similarity
from termsight.models.explanations import explain_risks
from termsight.models.linear import LinearModel
from termsight.models.quality import evaluate_risk_scores
from termsight.models.similarity import SIMILARITY_INPUTS
from termsight.operators.features import build_feature_table, page_view_block
from termsight.operators.training import enrollment_outcomes, with_features
from termsight.plans.campus import FEED_TABLES, TRAINING_TABLES, Campus
from termsight.plans.registry import job
from termsight.plans.term_files import TermFiles
from termsight.runtime import run_concurrently, stage
from termsight.sources.store import TableStore
from termsight.sources.tables import read_table


@job
def risk_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable logistic regression of adverse outcomes on week-3 features and report its odds ratios."""
    campus = Campus.open(spark, data_dir, *TRAINING_TABLES)
    return risk.risk_coefficients(campus.training_set(*risk.INTERPRETABLE_FEATURES))


@job
def adverse_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the adverse-outcome risk model on earlier terms and evaluate it on the latest term."""
    store = TableStore(spark, output_dir)
    scored = score_holdout_term(Campus.open(spark, data_dir, *TRAINING_TABLES), store)
    store.publish("tested_risk_model_quality", evaluate_risk_scores(scored, ["yrq"]))
    return scored


@job
def risk_horizon_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the risk model on past terms to compare prediction quality after one, two and three weeks."""
    cases = Campus.open(spark, data_dir, *TRAINING_TABLES).training_cases()
    store = TableStore(spark, output_dir)
    scored = store.publish("risk_horizon_backtest", risk.backtest(cases))
    store.publish(
        "risk_horizon_quality", evaluate_risk_scores(scored, ["yrq", "horizon_week"])
    )
    return scored


@job
def new_term_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Train on past terms, score the new term's enrollments, and rank each student's courses for advisers.

    Only the ``risk_scores`` partitions for the scored terms are overwritten; other terms are preserved.
    """
    store = TableStore(spark, output_dir)
    scores = stage(
        risk.rank_risks(*_prepare_scoring_inputs(spark, data_dir, landing_dir, store))
    )
    store.replace_partitions("risk_scores", scores, "yrq")
    return scores


@job
def risk_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = 3,
    landing_dir: str | None = None,
) -> DataFrame:
    """Return the early features that increase each new enrollment's risk the most, for advisers to discuss.

    Uses the saved model so that explanations match the scores advisers see. A model is fitted only if none exists.
    """
    store = TableStore(spark, output_dir)
    return explain_risks(
        *_prepare_scoring_inputs(spark, data_dir, landing_dir, store, refit=False), top
    )


@job
def similar_past_enrollments(
    spark: SparkSession, data_dir: str, k: int = 10, landing_dir: str | None = None
) -> DataFrame:
    """Find each new enrollment's ``k`` nearest past enrollments by early features and report their outcomes."""
    campus = Campus.open(spark, data_dir, *TRAINING_TABLES)
    files = TermFiles(spark, data_dir, landing_dir)

    def build_new_features() -> DataFrame:
        term = campus.new_term(files)
        return stage(
            term.early_features(*SIMILARITY_INPUTS).join(
                term.crosswalk, ENROLLMENT_KEY, "left_semi"
            )
        )

    def build_past_features() -> DataFrame:
        outcomes = enrollment_outcomes(campus.linked_outcomes)
        return stage(with_features(campus.early_features(*SIMILARITY_INPUTS), outcomes))

    return similarity.similar_past_enrollments(
        *run_concurrently(spark, build_new_features, build_past_features), k
    )


@job
def final_score_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the final assignment score from early features, holding out the latest completed term for testing."""
    campus = Campus.open(spark, data_dir, *FEED_TABLES)
    test_term = lit(campus["weekly_page_views"].agg(F.max("yrq")).first()[0])
    features = campus.features(last_week=EARLY_WEEKS, with_final_score=True)
    features = stage(features.filter("fin_pct BETWEEN 0 AND 1"))
    model = forecast.fit_forecast(features.filter(col("yrq") < test_term))
    model.save(TableStore(spark, output_dir), "final_score_model")
    return forecast.forecast_scores(model, features.filter(col("yrq") == test_term))


@job
def engagement_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster enrollments into four engagement patterns by their page-view distribution over the term."""
    views = build_feature_table(
        page_view_block(read_table(spark, data_dir, "weekly_page_views")).only("views")
    )
    clustered_df, patterns = clusters.cluster_profiles(clusters.view_profiles(views))
    TableStore(spark, output_dir).publish("engagement_patterns", patterns)
    return clustered_df


@job
def course_difficulty(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Estimate each course's difficulty from its grades, controlling for student ability."""
    return difficulty.course_difficulty(
        Campus.of_cohort(spark, data_dir, cohort_dir, "transcript_courses").grades
    )


def score_holdout_term(campus: Campus, store: TableStore) -> DataFrame:
    """Fit and save a model with the latest term held out, and publish its risk scores for that term."""
    cases = stage(campus.training_cases())
    test_term = lit(cases.agg(F.max("yrq")).first()[0])
    model = risk.fit_risk(
        cases.filter(col("yrq") < test_term),
        feature_columns(cases.columns) + risk.KNOWN_ATTRIBUTES,
    )
    model.save(store, "tested_risk_model")
    scored = cases.filter(col("yrq") == test_term).select(
        *CASE, "y", model.prediction(cases).alias("risk")
    )
    return store.publish("adverse_risk_model", scored)


def fit_and_save_risk_model(store: TableStore, training_df: DataFrame) -> LinearModel:
    """Fit the risk model on the training set, save it, and return the reloaded model."""
    risk.fit_risk(training_df, feature_columns(training_df.columns)).save(
        store, "risk_model"
    )
    return LinearModel.load(store, "risk_model")


def _prepare_scoring_inputs(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None,
    store: TableStore,
    refit: bool = True,
) -> tuple[LinearModel, DataFrame]:
    """Return the risk model trained on all past terms and the new term's scoring set."""
    campus = Campus.open(spark, data_dir, *TRAINING_TABLES)
    files = TermFiles(spark, data_dir, landing_dir)

    def fit_or_load_model() -> LinearModel:
        if refit or store.current("risk_model") is None:
            return fit_and_save_risk_model(store, campus.training_set())
        return LinearModel.load(store, "risk_model")

    return run_concurrently(
        spark, fit_or_load_model, lambda: stage(campus.new_term(files).scoring_set())
    )
