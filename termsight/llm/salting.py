"""Salting for skewed hash keys, such as the key of a text with millions of duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from termsight.operators.joins import broadcast_if_small
from termsight.operators.ordering import with_preceding_weight
from termsight.runtime import stage


def salt_skewed_keys(
    df: DataFrame,
    staged_df: DataFrame,
    key: str,
    weight: Column,
    max_weight: int,
    skewed_keys: list[int],
) -> tuple[DataFrame, DataFrame]:
    """Salt the low 32 bits of ``skewed_keys`` (64-bit keys exceeding ``max_weight``) consistently in both DataFrames.

    ``staged_df`` is a staged projection of ``df`` that includes ``key`` and ``doc_id``. Keys are first salted with
    ``doc_id``. Any that remain skewed come from duplicate rows, which are salted with a generated row ID and
    staged to keep those IDs stable.
    """
    if not skewed_keys:
        return df, staged_df
    salted_key = when(
        _is_in(key, skewed_keys), _salt_key(key, col("doc_id"))
    ).otherwise(col(key))
    df = df.withColumn(key, salted_key)
    staged_df = staged_df.withColumn(key, salted_key)

    if not (
        remaining_skewed_keys := find_skewed_keys(staged_df, key, weight, max_weight)
    ):
        return df, staged_df
    is_skewed = _is_in(key, remaining_skewed_keys)
    duplicates = stage(
        df.filter(is_skewed).withColumn(
            key, _salt_key(key, monotonically_increasing_id())
        )
    )
    return df.filter(~is_skewed).union(duplicates), staged_df.filter(~is_skewed).union(
        duplicates.select(staged_df.columns)
    )


def make_keys_unique(
    df: DataFrame, staged_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Replace every duplicate ``key``, skewed or not, with a unique key per row, consistently in both DataFrames.

    New keys are derived from consecutive row numbers starting at 0, so they do not depend on input partitioning.
    """
    duplicate_keys = stage(
        staged_df.groupBy(key)
        .agg((count("*") > 1).alias("repeats"))
        .filter("repeats")
        .select(key)
    )
    if not (n_duplicate_keys := duplicate_keys.count()):
        return df, staged_df
    duplicate_keys = broadcast_if_small(duplicate_keys, n_duplicate_keys)
    packed = df.join(duplicate_keys, key, "left_semi").select(
        col(key).alias("key"), struct("*").alias("row")
    )
    packed = stage(packed.withColumn("serial", monotonically_increasing_id()))
    numbered = with_preceding_weight(packed, ["key"], ["serial"], lit(1))
    rekeyed = numbered.withColumn(
        "row", col("row").withField(key, xxhash64("key", "weight_before"))
    )
    duplicates = stage(rekeyed.select("row.*"))
    unique_df, unique_staged_df = (
        table.join(duplicate_keys, key, "left_anti") for table in (df, staged_df)
    )
    return unique_df.union(duplicates), unique_staged_df.unionByName(
        duplicates.select(staged_df.columns)
    )


def find_skewed_keys(
    df: DataFrame, key: str, weight: Column, max_weight: int
) -> list[int]:
    """Return the keys whose summed weight exceeds ``max_weight``. There are at most total weight / ``max_weight``."""
    skew_flags = df.groupBy(key).agg((F.sum(weight) > max_weight).alias("is_heavy"))
    return [row[key] for row in skew_flags.filter("is_heavy").collect()]


def _is_in(key: str, values: list[int]) -> Column:
    return expr(f"{key} IN ({', '.join(f'{value}L' for value in values)})")


def _salt_key(key: str, salt: Column) -> Column:
    return col(key).bitwiseXOR(shiftrightunsigned(xxhash64(key, salt), 32))
