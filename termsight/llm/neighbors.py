"""Nearest neighbor search by inner product, implemented as a block matrix join.

Queries and items are hashed into blocks of bounded size, and each block pair is processed in one task. The task uses
int8 products to bound every score and computes exact scores only for pairs that could be in a query's top k. Per-block
results are combined with a heap merge. The bounds are conservative, so the result matches a brute-force search.

Nothing is broadcast or collected. Each item is shuffled once per query block, and each query once per item block.
"""

import heapq
import math
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from termsight.llm.tasks import map_slices
from termsight.llm.tiles import TILE_ITEMS, TILE_QUERIES, top_k_matches, quantize_blocks
from termsight.runtime import stage

BLOCK_VALUES = 4 << 20
LISTS_PER_MERGE = 64

_MATCHES_TYPE = "array<struct<score: double, vec_id: bigint>>"
_ARROW_MATCHES_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("vec_id", pa.int64())])
)


def nearest_neighbors(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` items by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Scores are computed in double precision
    and ties go to the smaller ``vec_id``. If there are fewer than ``k`` candidates, all are returned. Empty input
    returns no rows. Each block holds about ``block_values`` vector elements.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain null, NaN or infinity.
    Only vectors of equal dimension are compared. Rows are deduplicated by id, keeping the lexicographically smallest
    vector.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    queries = stage(_filter_valid_vectors(queries))
    items = stage(_filter_valid_vectors(items))
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = _n_blocks(queries, block_values, 1)
    n_item_blocks = _n_blocks(items, block_values, parallelism)

    def search_block_pair(
        key: tuple, query_table: pa.Table, item_table: pa.Table
    ) -> pa.Table:
        _, item_block, dim = (part.as_py() for part in key)
        item_batches = quantize_blocks(*_block_to_numpy(item_table, dim), TILE_ITEMS)
        query_batches = quantize_blocks(
            *_block_to_numpy(query_table, dim), TILE_QUERIES
        )
        matches = [
            pa.array(
                top_k_matches(batch, item_batches, k, skip_own_id), _ARROW_MATCHES_TYPE
            )
            for batch in query_batches
        ]
        return pa.table(
            {
                "query_id": query_table["vec_id"],
                "list": pa.repeat(pa.scalar(item_block, pa.int64()), len(query_table)),
                "matches": pa.chunked_array(matches, _ARROW_MATCHES_TYPE),
            }
        )

    group_keys = ["query_block", "item_block", "length"]
    match_lists = (
        _assign_block_pairs(
            queries, "query_block", n_query_blocks, "item_block", n_item_blocks
        )
        .groupBy(group_keys)
        .cogroup(
            _assign_block_pairs(
                items, "item_block", n_item_blocks, "query_block", n_query_blocks
            ).groupBy(group_keys)
        )
        .applyInArrow(
            search_block_pair, f"query_id bigint, list bigint, matches {_MATCHES_TYPE}"
        )
    )
    return (
        _merged(match_lists, n_item_blocks, k)
        .select("query_id", posexplode("matches"))
        .selectExpr("query_id", "pos + 1 AS rank", "col.vec_id", "col.score")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return (
        vectors.select(col("vec_id").cast("bigint"), "embedding")
        .filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _n_blocks(vectors: DataFrame, block_values: int, parallelism: int) -> int:
    """Return a block count that bounds block size, raised toward ``parallelism`` if there are enough rows per task."""
    n_rows, n_values = vectors.selectExpr(
        "count(*)", "nvl(sum(size(embedding)), 0)"
    ).first()
    return max(
        1, math.ceil(n_values / block_values), min(parallelism, n_rows // TILE_ITEMS)
    )


def _assign_block_pairs(
    vectors: DataFrame, own: str, n_own_blocks: int, other: str, n_other_blocks: int
) -> DataFrame:
    return vectors.select(
        "*",
        size("embedding").alias("length"),
        pmod(xxhash64("vec_id"), lit(n_own_blocks)).cast("int").alias(own),
        explode(sequence(lit(0), lit(n_other_blocks - 1))).alias(other),
    )


def _block_to_numpy(block: pa.Table, dim: int) -> tuple:
    return block["vec_id"].to_numpy(), block[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(-1, dim)


def _merged(match_lists: DataFrame, n_lists: int, k: int) -> DataFrame:
    """Merge to one top-k list per query, using a tree reduction so row size does not grow with the block count."""

    def merge_top_k(groups: pa.Array) -> pa.Array:
        ranked = (
            heapq.merge(*group, key=lambda m: (-m["score"], m["vec_id"]))
            for group in groups.to_pylist()
        )
        return pa.array(
            [list(islice(matches, k)) for matches in ranked], _ARROW_MATCHES_TYPE
        )

    while n_lists > 1:
        match_lists = (
            match_lists.groupBy(
                "query_id", expr(f"list div {LISTS_PER_MERGE}").alias("list")
            )
            .agg(collect_list("matches").alias("matches"))
            .withColumn(
                "matches", map_slices(col("matches"), merge_top_k, _MATCHES_TYPE)
            )
        )
        n_lists = math.ceil(n_lists / LISTS_PER_MERGE)
    return match_lists
