"""An exact k-nearest-neighbor join between two large tables of low-dimensional points.

A small sample of the items is used to partition the space into cells with similar item counts. Each
query first searches its own cell. The distance to its k-th match there is an upper bound on the true
k-th distance, so a second pass searches only the cells within that radius. Neither table is
broadcast, and a cell with many queries or items is split across several tasks.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, ceil, col, count, expr, inline, row_number

from termsight.operators import kdtree
from termsight.runtime import register_pickle_by_value, stage
from termsight.sources.schemas import to_ddl

MAX_ITEMS_PER_CELL = 200_000
MIN_ITEMS_PER_CELL = 1_000
QUERIES_PER_TASK = 50_000
ITEMS_PER_TASK = 2 * MAX_ITEMS_PER_CELL

_SAMPLE_PER_CELL = 64
_MAX_CELLS = 16_384


def nearest_neighbors(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    min_items_per_cell: int = MIN_ITEMS_PER_CELL,
    queries_per_task: int = QUERIES_PER_TASK,
    items_per_task: int = ITEMS_PER_TASK,
) -> DataFrame:
    """Return each query's ``k`` nearest items as ``query``, ``neighbor_rank``, ``item`` and Euclidean ``distance``.

    Both inputs need ``point``, a struct of non-null doubles, and a row identifier of any type named
    ``query`` or ``item``, respectively. Ties are broken arbitrarily.
    """
    register_pickle_by_value(kdtree)
    # Items at the same point are equidistant, so any k suffice. Each task drops the rest before the shuffle.
    rank_at_point = row_number().over(Window.partitionBy("point").orderBy("item"))
    items = stage(
        items.select("item", "point", rank_at_point.alias("copy"))
        .filter(col("copy") <= k)
        .drop("copy")
    )
    tree = _partition_into_cells(items, min_items_per_cell)

    def assign_cells(rows: DataFrame, partitioner) -> DataFrame:
        return stage(
            rows.mapInArrow(
                partial(partitioner, tree=tree),
                to_ddl(dict(rows.dtypes, cell="bigint")),
            )
        )

    items = assign_cells(items, kdtree.to_home_cells)
    search = partial(
        _search_cells,
        items=items,
        k=k,
        queries_per_task=queries_per_task,
        items_per_task=items_per_task,
    )
    unbounded_queries = queries.selectExpr("query", "point", "double('inf') AS radius")
    same_cell_matches = stage(
        search(assign_cells(unbounded_queries, kdtree.to_home_cells))
    )
    radius = expr(
        f"min(if(size(matches) = {k}, array_max(matches.distance), double('inf'))) AS radius"
    )
    bounded_queries = same_cell_matches.groupBy("query", "point").agg(radius)
    cross_cell_matches = search(
        assign_cells(bounded_queries, kdtree.to_bordering_cells)
    )
    rank = row_number().over(Window.partitionBy("query").orderBy("distance", "item"))
    return (
        same_cell_matches.union(cross_cell_matches)
        .select("query", inline("matches"))
        .select("query", rank.alias("neighbor_rank"), "item", "distance")
        .filter(col("neighbor_rank") <= k)
    )


def _partition_into_cells(
    items: DataFrame, min_items_per_cell: int
) -> kdtree.Split | int:
    n_items = items.count()
    target_parallelism = min(
        items.sparkSession.sparkContext.defaultParallelism,
        n_items // min_items_per_cell,
    )
    n_cells = min(max(n_items // MAX_ITEMS_PER_CELL, target_parallelism, 1), _MAX_CELLS)
    sample_size = n_cells * _SAMPLE_PER_CELL
    sample = (
        items.select("point")
        .sample(min(sample_size / max(n_items, 1), 1.0), seed=0)
        .toArrow()
    )
    return kdtree.build(
        kdtree.to_coordinate_matrix(sample),
        leaf_size=len(sample) * 3 // (2 * n_cells) + 1,
    )[0]


def _search_cells(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    queries_per_task: int,
    items_per_task: int,
) -> DataFrame:
    """Find each query's matches in its assigned cell. A skewed cell produces one row per query and item partition."""

    def count_splits(rows: DataFrame, rows_per_task: int, output_col: str) -> DataFrame:
        return rows.groupBy("cell").agg(
            ceil(count("*") / rows_per_task).alias(output_col)
        )

    # Safe to broadcast: there is one row per cell, and the sample limits the number of cells.
    split_counts = count_splits(queries, queries_per_task, "n_shards").join(
        count_splits(items, items_per_task, "n_parts"), "cell"
    )
    salted_queries = queries.join(broadcast(split_counts), "cell").selectExpr(
        *queries.columns,
        "pmod(xxhash64(query), n_shards) AS shard",
        "explode(sequence(0L, n_parts - 1)) AS part",
    )
    salted_items = items.join(broadcast(split_counts), "cell").selectExpr(
        *items.columns,
        "explode(sequence(0L, n_shards - 1)) AS shard",
        "pmod(xxhash64(item), n_parts) AS part",
    )
    matches_type = (
        f"array<struct<distance: double, item: {dict(items.dtypes)['item']}>>"
    )
    schema = to_ddl(dict(queries.select("query", "point").dtypes, matches=matches_type))
    cogrouped = salted_queries.groupBy("cell", "shard", "part").cogroup(
        salted_items.groupBy("cell", "shard", "part")
    )
    return cogrouped.applyInArrow(
        lambda cell_queries, cell_items: kdtree.search_cell(
            cell_queries, cell_items, k
        ),
        schema,
    )
