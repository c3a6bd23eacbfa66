"""Random allocation of exact quotas to shards, using a tree of multivariate hypergeometric draws in Spark SQL.

The result has the same distribution as shuffling all blocks and splitting them into equal-count shards, but only
counts are sampled. Each tree node is a row holding the shard range ``[low, high)`` and, for each source, the
contiguous run of draws allocated to it. The left child samples its share without replacement and the right child
gets the remainder, so every quota is met exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

# Number of tree levels expanded within a task before the nodes are repartitioned.
LEVELS_PER_STAGE = 6


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split one (``source_id``, ``quota``) row per source into (``shard``, ``source_id``, ``first``, ``n_draws``) rows.

    Each shard takes ``n_draws`` of the source's draws starting at offset ``first``. Shard totals differ by at most one.
    """
    run = struct(
        "source_id",
        lit(0).cast("bigint").alias("first"),
        col("quota").cast("bigint").alias("n_draws"),
    )
    nodes = quotas.agg(
        sort_array(collect_list(run)).alias("runs"), F.sum("quota").alias("total")
    ).withColumns({"low": lit(0), "high": lit(n_shards)})
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(min(2**level, 2 ** (2 * LEVELS_PER_STAGE)), "low")
    return nodes.select(col("low").alias("shard"), inline("runs")).filter("n_draws > 0")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in ``population`` are selected in ``draws`` draws without replacement.

    Uses the Gumbel-max trick in a single pass over the possible counts, deriving each log probability from the
    previous one. By Hoeffding's bound, the truncated tails have probability below 1e-21.
    """
    mean = coalesce(try_divide(successes.cast("double") * draws, population), lit(0))
    max_deviation = 5 * sqrt(least(successes, draws)) + 1
    min_count = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    max_count = least(successes, draws, ceil(mean + max_deviation))

    def update_argmax(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2**52
        candidate = struct(
            (acc["log_chance"] - log(-log(uniform))).alias("height"), k.alias("taken")
        )
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        return struct(
            (acc["log_chance"] + log(pmf_ratio)).alias("log_chance"),
            greatest(acc["leader"], candidate).alias("leader"),
        )

    sentinel = struct(lit(float("-inf")).alias("height"), min_count.alias("taken"))
    initial_state = struct(lit(0.0).alias("log_chance"), sentinel.alias("leader"))
    return aggregate(sequence(min_count, max_count), initial_state, update_argmax)[
        "leader"
    ]["taken"]


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    def draw_from_source(acc: Column, run: Column) -> Column:
        # The ``wanted`` array tracks the left child's remaining draws before each source and after the last one.
        remaining = element_at(acc["wanted"], -1)
        draw_seed = xxhash64(lit(seed), "low", "high", run["source_id"])
        n_left = sample_hypergeometric(
            acc["population"], run["n_draws"], remaining, draw_seed
        )
        return struct(
            (acc["population"] - run["n_draws"]).alias("population"),
            array_append(acc["wanted"], remaining - n_left).alias("wanted"),
        )

    initial_state = struct(
        col("total").alias("population"), array("left_total").alias("wanted")
    )
    n_left = "(wanted[i] - wanted[i + 1])"
    left_runs = f"transform(runs, (run, i) -> struct(run.source_id, run.first, {n_left} AS n_draws))"
    right_runs = (
        "transform(runs, (run, i) -> "
        f"struct(run.source_id, run.first + {n_left} AS first, run.n_draws - {n_left} AS n_draws))"
    )
    return (
        nodes.withColumn("middle", expr("int((low + high) div 2)"))
        .withColumn("left_total", expr("total * (middle - low) div (high - low)"))
        .withColumn(
            "wanted", aggregate("runs", initial_state, draw_from_source)["wanted"]
        )
        .selectExpr(
            f"""inline(array(
                struct({left_runs} AS runs, left_total AS total, low, middle AS high),
                struct({right_runs} AS runs, total - left_total AS total, middle AS low, high)))"""
        )
        .filter("low < high")
    )
