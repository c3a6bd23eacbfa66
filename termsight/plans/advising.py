"""Advising jobs: the adviser worklist and the checks that validate its risk scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from termsight.functions.weeks import EARLY_WEEKS, feature_column, feature_columns
from termsight.keys import ENROLLMENT_KEY
from termsight.models import drift, risk, similarity
from termsight.models.explanations import explain_risks
from termsight.models.quality import evaluate_risk_scores
from termsight.operators import advising, assignments, extracts, feed_files
from termsight.operators.features import build_feature_table, page_view_block
from termsight.operators.key_set import KeySet
from termsight.plans.campus import TRAINING_TABLES, Campus
from termsight.plans.models import fit_and_save_risk_model, score_holdout_term
from termsight.plans.new_term import find_inactive_registrations
from termsight.plans.registry import job
from termsight.plans.term_files import TermFiles
from termsight.runtime import parallel_map, run_concurrently, stage
from termsight.sources.store import TableStore


@job
def adviser_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Build a ranked student worklist from the new term's files, with risk, missing work and inactive courses.

    Also writes the scores, their explanations, similar past enrollments and inactive registrations, all from a single
    read of the files and one saved model. Each run overwrites the term partitions it covers, writing the worklist last.
    """
    campus = Campus.open(
        spark, data_dir, *TRAINING_TABLES, "term_records", "calendar_days"
    )
    files = TermFiles(spark, data_dir, landing_dir)
    store = TableStore(spark, output_dir)
    new_term = campus.new_term(files)
    training_df, features = run_concurrently(
        spark,
        lambda: stage(campus.training_set().filter("y IS NOT NULL")),
        lambda: stage(new_term.scoring_set()),
    )
    model = fit_and_save_risk_model(store, training_df)
    past_enrollments = training_df.groupBy(ENROLLMENT_KEY).agg(
        *(F.max(name).alias(name) for name in ["y", *model.inputs])
    )
    scores, inactive_registrations, similar_enrollments = run_concurrently(
        spark,
        lambda: stage(risk.rank_risks(model, features)),
        lambda: stage(find_inactive_registrations(campus, features)),
        lambda: similarity.similar_past_enrollments(
            features.dropDuplicates(ENROLLMENT_KEY), past_enrollments
        ),
    )
    worklist = stage(advising.build_worklist(features, scores, inactive_registrations))
    terms = [row.yrq for row in worklist.select("yrq").distinct().collect()]

    store.publish_all(
        {
            "ingest_term_feeds": feed_files.load_report(
                files.manifest(), files.staged_lines
            ),
            "files_without_feed": files.manifest().filter("feed IS NULL"),
            "rejected_lines": feed_files.rejected_lines(files.staged_lines),
        }
    )
    partitioned_outputs = {
        "risk_scores": scores,
        "risk_explanations": explain_risks(model, features),
        "similar_past_enrollments": similar_enrollments,
        "registered_without_activity": inactive_registrations,
    }
    parallel_map(
        spark,
        lambda table: store.replace_partitions(
            table, partitioned_outputs[table], "yrq", terms
        ),
        partitioned_outputs,
    )
    store.replace_partitions("adviser_worklist", worklist, "yrq")
    return worklist


@job
def feature_drift(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Measure each early feature's distribution drift between the training set and the new term."""
    campus = Campus.open(spark, data_dir, *TRAINING_TABLES)
    files = TermFiles(spark, data_dir, landing_dir)

    def stage_features(df: DataFrame) -> DataFrame:
        return stage(df.select(feature_columns(df.columns)))

    training_df, new_term_df = run_concurrently(
        spark,
        lambda: stage_features(campus.training_set().filter("y IS NOT NULL")),
        lambda: stage_features(campus.new_term(files).scoring_set()),
    )
    return drift.feature_drift(training_df, new_term_df)


@job
def risk_group_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare one risk model's accuracy across student groups on the holdout term."""
    campus = Campus.open(spark, data_dir, *TRAINING_TABLES, "term_records")
    store = TableStore(spark, output_dir)
    scored = score_holdout_term(campus, store).filter("y IS NOT NULL")
    student_keys = KeySet(scored, "student_key")
    page_views = campus["weekly_page_views"]
    census = extracts.get_cohort_census(
        campus["term_records"], student_keys, page_views, extracts.CENSUS_DAY
    )
    profiles = extracts.student_profile(campus["students"], student_keys, page_views)
    cases = store.publish(
        "audited_cases", advising.with_student_groups(scored, census, profiles)
    )

    group_cols = ["attribute", "group_value"]
    attributes = [*advising.CENSUS_GROUPS, "conditional", "all"]
    metrics = evaluate_risk_scores(
        cases.withColumn("all", lit("all")).unpivot(
            ["y", "risk"], attributes, *group_cols
        ),
        group_cols,
    )
    return metrics.selectExpr(
        *group_cols,
        "n_cases",
        "n_adverse",
        "mean_risk",
        "brier_score AS brier",
        "roc_auc",
    )


@job
def student_term_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join census, admission profile, prior grades and early activity into one labelled row per student and term."""
    campus = Campus.open(
        spark, data_dir, *TRAINING_TABLES, "term_records", "program_codes"
    )
    campus = campus.with_cohort(stage(campus.identities))
    page_views = campus["weekly_page_views"]
    cumulative_views = build_feature_table(
        page_view_block(page_views, EARLY_WEEKS).only("csum_pgvw")
    )
    early_assignments = assignments.assignment_panel(
        campus["weekly_assignments"]
    ).filter(f"week BETWEEN 1 AND {EARLY_WEEKS}")
    activity = cumulative_views.selectExpr(
        *ENROLLMENT_KEY, f"{feature_column('csum_pgvw', EARLY_WEEKS)} AS early_views"
    ).join(
        early_assignments.groupBy(ENROLLMENT_KEY).agg(
            F.sum("statusmissing").alias("early_missing")
        ),
        ENROLLMENT_KEY,
        "full",
    )
    features = advising.student_term_features(
        stage(
            extracts.census_snapshot(
                campus["term_records"],
                campus["program_codes"],
                campus.cohort,
                page_views,
            )
        ),
        extracts.student_profile(campus["students"], campus.cohort, page_views),
        campus.grades,
        campus.crosswalk,
        activity,
    )
    return TableStore(spark, output_dir).publish("student_term_features", features)
