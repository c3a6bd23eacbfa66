"""Explain risk scores with feature contributions that an adviser can discuss with the student."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    create_map,
    exp,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    try_element_at,
    when,
)

from termsight.functions.weeks import split_feature_column
from termsight.keys import CASE
from termsight.models.linear import LinearModel

# Measures within a topic are correlated, so the model splits their joint effect among them. The topic total tells an
# adviser whether a single feature reflects a wider problem.
FEATURE_TOPICS = {
    "scores in this course": ["curr_pct_score", "csum_pct_score"],
    "missing work in this course": ["missing", "csum_miss"],
    "late work in this course": ["late", "csum_late"],
    "page views": ["views", "csum_pgvw", "crs_avg_pgvw", "usr_avg_pgvw"],
    "use of files and quizzes": ["files", "quiz"],
    "work across all courses": [
        "all_late",
        "all_miss",
        "all_mean_curr_score",
        "all_assignments",
    ],
}


def explain_risks(model: LinearModel, features: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` features that most increase each case's odds, with their values and topics.

    ``odds_factor`` is the odds ratio relative to holding the feature at its training mean, and
    ``topic_odds_factor`` is the combined ratio for all features in its topic. A case with no positive contributions
    keeps one row with null explanation columns.
    """
    effects_by_topic = defaultdict(list)
    for term_index, term in enumerate(model.terms):
        effects_by_topic[_get_feature_topic(term.column)].append(
            f"effects[{term_index}]"
        )
    feature_names = lit(model.inputs)
    topics = lit([_get_feature_topic(column) for column in model.inputs])
    topic_totals = create_map(
        *(
            item
            for topic, exprs in effects_by_topic.items()
            for item in (lit(topic), expr("+".join(exprs)))
        )
    )
    indexed_effects = arrays_zip(
        "effects", sequence(lit(0), lit(len(model.terms) - 1)).alias("number")
    )
    term_index = when(col("reason.effects") > 0, col("reason.number"))
    return (
        features.select(
            *CASE,
            model.prediction(features).alias("risk"),
            array(*model.inputs).alias("inputs"),
            array(*(expr(term.contribution_sql()) for term in model.terms)).alias(
                "effects"
            ),
        )
        .select(
            "*",
            posexplode(F.slice(sort_array(indexed_effects, asc=False), 1, top_n)).alias(
                "position", "reason"
            ),
        )
        .filter("position = 0 OR reason.effects > 0")
        .select(
            *CASE,
            "risk",
            (col("position") + 1).alias("reason_rank"),
            get(feature_names, term_index).alias("feature"),
            get("inputs", term_index).alias("feature_value"),
            exp(get("effects", term_index)).alias("odds_factor"),
            get(topics, term_index).alias("topic"),
            exp(try_element_at(topic_totals, get(topics, term_index))).alias(
                "topic_odds_factor"
            ),
        )
    )


def _get_feature_topic(column: str) -> str:
    measure, _ = split_feature_column(column) or (column, None)
    return next(
        (topic for topic, measures in FEATURE_TOPICS.items() if measure in measures),
        measure,
    )
