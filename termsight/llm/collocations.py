"""Collocation extraction: score frequent phrases by their minimum association score over all split points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit

from termsight.llm.itemsets import PhraseCounts
from termsight.operators.joins import lookup_join
from termsight.operators.ordering import with_preceding_weight

SCORE_SCALE = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]


def score_collocations(counts: PhraseCounts, covered_percent: int = 50) -> DataFrame:
    """Score multi-word phrases and return ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` is the phrase count and ``n`` is the language's total word count. Each two-way split has left and right counts
    ``l`` and ``r`` and the score ``a * a / (l * r)``, computed exactly and truncated to integer millionths. The
    lowest-scoring split is used, with ties going to the first. A phrase is dropped if a longer phrase containing it has
    at least ``covered_percent`` percent of its count. Empty input returns no rows.
    """
    candidates = counts.phrases.filter("n_words > 1").selectExpr(
        *_PHRASE_KEY, "n_words", "count AS a"
    )
    splits = candidates.withColumn(
        "k", explode(expr("sequence(1, n_words - 1)"))
    ).withColumns(
        {
            "first": expr("substring_index(phrase, ' ', k)"),
            "rest": expr("substring_index(phrase, ' ', k - n_words)"),
        }
    )
    for part_col, count_col in ("first", "l"), ("rest", "r"):
        part_counts = counts.phrases.selectExpr(
            "lang", f"phrase AS {part_col}", f"count AS {count_col}"
        )
        splits = lookup_join(splits, part_counts, ["lang", part_col])
    score_sql = (
        f"{SCORE_SCALE}BD * cast(a AS decimal(19)) * a div (cast(l AS decimal(19)) * r)"
    )
    min_split = expr(f"min(struct({score_sql} AS score, k, l, r)) AS cut")
    scored = (
        splits.groupBy(*_PHRASE_KEY, "a")
        .agg(min_split)
        .join(_max_superphrase_counts(candidates), _PHRASE_KEY, "left")
    )
    filtered = scored.filter(
        f"longer IS NULL OR 100 * longer < {covered_percent:d} * a"
    )
    return lookup_join(filtered, counts.totals, ["lang"]).selectExpr(
        *_PHRASE_KEY, "a", "cut.l", "cut.r", "n_words AS n", "cut.score"
    )


def top_collocations(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows of ``score_collocations`` per language, with a one-based ``rank``.

    Rows are ordered by descending score, descending count, then the phrase's UTF-8 bytes. Ranking is range-partitioned
    across tasks, regardless of a language's size or number of tied scores.
    """
    ranked = with_preceding_weight(
        scored, ["lang"], [desc("score"), desc("a"), "phrase"], lit(1)
    )
    top_ranked = ranked.withColumn("rank", col("weight_before") + 1).filter(
        col("rank") <= top_n
    )
    return top_ranked.select("lang", "rank", *scored.drop("lang").columns)


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """Return, for each phrase, the maximum count of any longer phrase that contains it.

    The maximum is always reached by a phrase exactly one word longer, so only those are checked.
    """
    subphrases = expr(
        "array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words))"
    )
    exploded = candidates.filter("n_words > 2").select(
        "lang", explode(subphrases).alias("phrase"), "a"
    )
    return exploded.groupBy(_PHRASE_KEY).agg(F.max("a").alias("longer"))
