"""Sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from termsight.llm.columns import text_or_empty
from termsight.operators.joins import broadcast_if_small, union_all

EXAMPLES_PER_CLASS = 10_000


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    per_class: int = EXAMPLES_PER_CLASS,
) -> DataFrame:
    """Return ``doc_id``, ``label`` and full ``text`` for up to ``per_class`` documents from each class (0 and 1).

    Documents are selected by a hash of the id, so the sample is deterministic. Null and non-binary labels are ignored,
    as are ids with conflicting labels. Duplicate ids yield one example, with the lexicographically smallest text.
    """
    consistent_labels = (
        labels.filter(col(label_col).cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            (F.min(label_col) == F.max(label_col)).alias("agree"),
        )
        .filter("agree")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = union_all(
        consistent_labels.filter(col("label") == value)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for value in (0, 1)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, 2 * per_class), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(
        F.min(text_or_empty()).alias("text")
    )
