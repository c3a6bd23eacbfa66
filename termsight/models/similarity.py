"""Nearest-neighbor search for past enrollments with similar early-week activity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from termsight.functions.weeks import EARLY_WEEKS, feature_column, weeks_through
from termsight.keys import ENROLLMENT_KEY
from termsight.models.encoding import log_count, unit_score
from termsight.operators.neighbors import nearest_neighbors

# Measures and encoders used to build each enrollment's early-week feature vector.
SIMILARITY_INPUTS = {"views": log_count, "curr_pct_score": unit_score}


def similar_past_enrollments(
    new_df: DataFrame, past_df: DataFrame, k: int = 10, last_week: int = EARLY_WEEKS
) -> DataFrame:
    """For each new enrollment, return the ``k`` nearest past ones by early views and scores, with their label ``y``."""
    feature_exprs = [
        f"{encoder(feature_column(measure, week))} AS {feature_column(measure, week)}"
        for measure, encoder in SIMILARITY_INPUTS.items()
        for week in weeks_through(last_week)
    ]
    point = expr(f"struct({', '.join(feature_exprs)}) AS point")
    item = struct(*[col(name).alias(f"past_{name}") for name in [*ENROLLMENT_KEY, "y"]])
    queries = new_df.select(struct(*ENROLLMENT_KEY).alias("query"), point)
    items = past_df.select(item.alias("item"), point)
    return nearest_neighbors(queries, items, k).select(
        "query.*", "neighbor_rank", "item.*", "distance"
    )
