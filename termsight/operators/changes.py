"""Row-level change detection between two versions of a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, struct, when


def diff_rows(old_df: DataFrame, new_df: DataFrame, key_col: str) -> DataFrame:
    """Return the ``change_type`` of each key in either version, plus ``changed_columns`` for updates.

    ``key_col`` must be unique in each version. Comparisons are exact and null-safe. A struct counts as one column.
    """
    value_cols = sorted(old_df.drop(key_col).columns)
    values = struct(*value_cols)
    joined = old_df.select(key_col, values.alias("old")).join(
        new_df.select(key_col, values.alias("new")), key_col, "full"
    )
    changed_cols = concat_ws(
        ",",
        *(
            when(~col("old")[name].eqNullSafe(col("new")[name]), name)
            for name in value_cols
        )
    )
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("differing") != "", "updated")
        .otherwise("kept")
    )
    return (
        joined.withColumn("differing", changed_cols)
        .withColumn("change_type", change_type)
        .selectExpr(
            key_col,
            "change_type",
            "if(change_type = 'updated', differing, null) AS changed_columns",
        )
    )
