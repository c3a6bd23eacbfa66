"""Mix data sources to target weights, using only DataFrame operations.

1. Assign each source a target word count and hash its documents into blocks of roughly equal word count.
2. Convert the target to an exact block quota: every block once per full pass, plus a prefix for the partial pass.
3. Divide the quotas among the shards with ``split_quotas``. A permutation maps each shard's draws to blocks, so
   no two shards get the same copy of a block.
4. Shuffle the documents within each shard.

Planning uses only sizes and hashes. Text is partitioned only by block and by shard, never by source.
Single-partition operations are limited to tables with one row per source.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from termsight.llm.columns import text_or_empty, unused_column_name, word_count
from termsight.llm.salting import make_keys_unique
from termsight.llm.splitting_tree import split_quotas
from termsight.operators.joins import broadcast_if_small, lookup_join
from termsight.operators.ordering import with_preceding_weight
from termsight.runtime import stage
from termsight.sources.schemas import quoted

MIN_SHARDS = 128
WORDS_PER_SHARD = 32_000_000
BLOCKS_PER_SHARD = 256
MIN_BLOCK_WORDS = 2_048
# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
_STRIDE = 11_400_714_819_323_198_549


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    n_shards: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return all of ``docs`` with ``size`` (word count), the source's ``source_size`` and ``target``, and ``shards``.

    ``weights`` has ``source`` and ``weight`` columns. A budget of ``share`` times the total word count is allocated
    to sources by weight. Each target is capped at ``max_repeats`` times the source size, and the excess is
    redistributed by weight. ``shards`` lists the shard of each sampled copy of a document and is empty if the
    document is not sampled. Documents are never split, their copy counts differ by at most one within a source, and
    each source misses its target by at most half a document.

    A null source is treated like any other. Sources without a positive weight get a target of 0, and multiple weights
    for a source are summed. Documents with no words, including null texts, are never sampled. Duplicate rows count as
    separate documents. Ties are broken by hash, so results are deterministic. Empty input returns no rows, and existing
    columns with the four output names are replaced. The default is one shard per 32 million words, and at least 128.
    """
    return _plan(docs, weights, share, max_repeats, n_shards, seed)[0]


def _plan(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_repeats: int,
    n_shards: int | None,
    seed: int,
) -> tuple[DataFrame, int]:
    if share < 0 or max_repeats < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError(
            "share must not be negative, and max_repeats and n_shards must be positive"
        )
    key_col, plan_col, block_col, shards_col = (
        unused_column_name(docs, name) for name in ("_key", "_plan", "_cell", "_drawn")
    )
    records = docs.withColumns(
        {
            "size": word_count(text_or_empty()),
            key_col: xxhash64(lit(seed), "source", "doc_id", "text"),
        }
    )
    doc_sizes = stage(records.select("source", "size", key_col))
    total_words = doc_sizes.selectExpr("nvl(sum(size), 0)").first()[0]
    records, doc_sizes = make_keys_unique(records, doc_sizes, key_col)

    n_shards = n_shards or max(
        MIN_SHARDS, math.ceil(total_words * share / WORDS_PER_SHARD)
    )
    words_per_block = max(
        MIN_BLOCK_WORDS, total_words * share / (n_shards * BLOCKS_PER_SHARD)
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stage(
        _plan_passes(
            source_targets(source_sizes, weights, total_words * share, max_repeats),
            words_per_block,
        )
    )
    n_sources = sources.count()
    sources = stage(
        _with_quotas(sources, n_sources, doc_sizes.withColumnRenamed(key_col, "key"))
    )
    block_shards = _sample_blocks(sources, n_sources, n_shards, seed).toDF(
        block_col, shards_col
    )

    source_plan = col(plan_col)
    is_filler = col(key_col).eqNullSafe(source_plan["filler"])
    block_id = when(is_filler, source_plan["last_block"]).otherwise(
        pmod(key_col, source_plan["n_blocks"])
    )
    in_last_pass = is_filler | (
        struct(block_id.alias("block_id"), col(key_col).alias("key"))
        <= source_plan["cut"]
    )
    n_copies = when(
        col("size") > 0, source_plan["passes"] + when(in_last_pass, 1).otherwise(0)
    ).otherwise(0)
    source_plans = broadcast_if_small(
        sources.select(struct("*").alias(plan_col)), n_sources
    )
    joined = records.join(source_plans, col("source").eqNullSafe(source_plan["source"]))
    planned = (
        lookup_join(
            joined.withColumn(block_col, source_plan["first_cell"] + block_id),
            block_shards,
            [block_col],
            "left",
        )
        .withColumns(
            {
                "source_size": source_plan["source_size"],
                "target": source_plan["target"],
                "shards": F.slice(
                    coalesce(shards_col, array()), 1, n_copies.cast("int")
                ),
            }
        )
        .drop(key_col, plan_col, block_col, shards_col)
    )
    return planned, n_shards


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    n_shards: int | None = None,
    seed: int = 0,
    shard_column: str | None = None,
) -> DataFrame:
    """Build the mix described by ``plan_mix``: one row per sampled copy, with the columns of ``docs`` unchanged.

    Each shard is a randomly ordered partition whose id is the shard id. It is therefore written as one file, from
    which ``with_shard_positions`` can recover the id. Pass ``shard_column`` to include the id in the output directly.
    """
    extra_columns = docs.drop("doc_id", "source", "text").columns
    packed = docs.select(
        "doc_id", "source", "text", struct(*map(quoted, extra_columns)).alias("others")
    )
    planned, n_shards = _plan(packed, weights, share, max_repeats, n_shards, seed)
    shuffled = (
        planned.select(*packed.columns, posexplode("shards").alias("copy", "shard"))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard", xxhash64(lit(seed), "copy", "doc_id", "text"))
    )
    columns = {
        name: col("others")[name] if name in extra_columns else col(name)
        for name in docs.columns
    }
    if shard_column:
        columns[shard_column] = col("shard")
    return shuffled.select([column.alias(name) for name, column in columns.items()])


def with_shard_positions(mix: DataFrame) -> DataFrame:
    """Add or replace ``shard`` and the 0-based ``position`` within it, for a computed mix or one read from Parquet."""
    if mix.inputFiles():
        metadata = mix.metadataColumn("_metadata")
        shard = regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast("int")
        position = metadata["row_index"]
    else:
        shard = spark_partition_id()
        position = monotonically_increasing_id() % 2**33
    return mix.withColumns({"shard": shard, "position": position})


def source_targets(
    source_sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` word count to a table with one (``source``, ``source_size``) row per source.

    Uses water-filling: sources saturate in order of capacity per unit weight. Assuming that a prefix is saturated and
    the others share the remaining budget gives a candidate level, in words per unit weight. The true level is the
    maximum of these candidates.
    """
    grouped_weights = weights.filter("weight > 0 AND weight < double('inf')").groupBy(
        col("source").alias("weighted")
    )
    capacity = col("source_size").cast("double") * max_repeats
    weight = col("weight")
    saturation_level = capacity / weight
    saturated_words = (
        F.sum(capacity).over(
            Window.orderBy(saturation_level.asc_nulls_last(), asc("source"))
        )
        - capacity
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(saturation_level.desc(), desc("source"))
    )
    level = F.max("level").over(Window.partitionBy())
    return (
        source_sizes.join(
            grouped_weights.agg(F.sum(weight.cast("double")).alias("weight")),
            expr("source <=> weighted"),
            "left",
        )
        .withColumn(
            "level",
            when(weight.isNotNull(), (budget - saturated_words) / remaining_weight),
        )
        .select(
            "source",
            "source_size",
            least(capacity, coalesce(level * weight, lit(0))).alias("target"),
        )
    )


def _plan_passes(targets: DataFrame, words_per_block: float) -> DataFrame:
    """Assign source ids and block offsets, and split each target into full ``passes`` and a ``remainder``."""
    source_window = Window.orderBy(asc_nulls_last("source"))
    n_blocks = greatest(lit(1), F.round(col("source_size") / words_per_block)).cast(
        "bigint"
    )
    passes = floor(col("target") / greatest("source_size", lit(1)))
    return targets.withColumns(
        {
            "source_id": row_number().over(source_window),
            "n_blocks": n_blocks,
            "first_cell": F.sum(n_blocks).over(source_window) - n_blocks,
            "passes": passes,
            "remainder": col("target") - passes * col("source_size"),
        }
    )


def _with_quotas(sources: DataFrame, n_sources: int, doc_sizes: DataFrame) -> DataFrame:
    """Add each source's block ``quota`` and the cutoff of its final, partial pass.

    The partial pass takes documents in (block, key) order up to ``cut``, the last one that fits. The remaining
    document that best closes the gap to the target is the ``filler`` and is reassigned to ``last_block``.
    """
    source_lookup = broadcast_if_small(
        sources.withColumnRenamed("source", "known"), n_sources
    )
    candidates = (
        doc_sizes.filter("size > 0")
        .join(source_lookup, expr("source <=> known"))
        .groupBy(
            "source_id", "remainder", pmod("key", "n_blocks").alias("block_id"), "key"
        )
        .agg(F.sum("size").alias("size"))
        .filter("remainder > 0")
    )
    candidates = with_preceding_weight(
        candidates, ["source_id"], ["block_id", "key"], col("size")
    )
    candidates = stage(
        candidates.withColumn("fits", expr("weight_before + size <= remainder"))
    )
    within_budget = candidates.filter("fits").groupBy("source_id")
    cutoffs = within_budget.agg(
        F.max(struct("block_id", "key")).alias("cut"), F.sum("size").alias("used")
    )
    gap = col("remainder") - coalesce("used", lit(0))
    fillers = (
        candidates.join(broadcast_if_small(cutoffs, n_sources), "source_id", "left")
        .filter(~col("fits") & (col("size") < 2 * gap))
        .groupBy("source_id")
        .agg(min_by("key", struct(F.abs(col("size") - gap), "key")).alias("filler"))
    )
    return (
        sources.join(cutoffs.drop("used"), "source_id", "left")
        .join(fillers, "source_id", "left")
        .withColumn(
            "last_block", expr("coalesce(cut.block_id, if(filler IS NULL, -1, 0))")
        )
        .withColumn("quota", expr("passes * n_blocks + last_block + 1"))
    )


def _sample_blocks(
    sources: DataFrame, n_sources: int, n_shards: int, seed: int
) -> DataFrame:
    """Return each sampled block's global index and the shard it is assigned to in each pass."""
    draw_ranges = split_quotas(sources, n_shards, seed).join(
        broadcast_if_small(sources, n_sources), "source_id"
    )
    return (
        draw_ranges.withColumn(
            "draw", explode(expr("sequence(first, first + n_draws - 1)"))
        )
        .withColumn(
            "ticket",
            _permute_index(col("draw"), col("quota"), xxhash64(lit(seed), "source_id")),
        )
        .groupBy(expr("first_cell + ticket % n_blocks"))
        .agg(sort_array(collect_list(struct("ticket", "shard")))["shard"])
    )


def _permute_index(index: Column, modulus: Column, offset: Column) -> Column:
    return pmod(
        index.cast("decimal(17)") * expr(f"{_STRIDE}BD") + pmod(offset, modulus),
        modulus,
    ).cast("bigint")
