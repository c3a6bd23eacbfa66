"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration relabels every node as the lowest-hash node it is known to be connected to, then drops
self-loops. Using a new hash per iteration removes a constant fraction of the nodes in expectation,
so even a long chain converges in a logarithmic number of iterations. Each task first runs union-find
on its own edges, which usually resolves small components immediately.
"""

from functools import partial
from itertools import count
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from termsight.operators import union_find
from termsight.operators.joins import lookup_join
from termsight.operators.partitioning import estimate_task_count
from termsight.runtime import register_pickle_by_value, stage

NODES_PER_TASK = 1_000_000
# Larger partitions allow more local merging, so the task count is reduced as the graph shrinks.
EDGES_PER_TASK = 100_000


def connected_components(
    edges: DataFrame, nodes_per_task: int = NODES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of the bigint edges (``a``, ``b``) and its ``component``, labelled by an arbitrary member."""
    register_pickle_by_value(union_find)
    labels, edges = None, stage(edges)
    n_edges = edges.count()
    n_label_tasks = estimate_task_count(edges.sparkSession, 2 * n_edges)
    for seed in count():
        n_tasks = max(ceil(n_edges / EDGES_PER_TASK), 1)
        merge_locally = partial(
            union_find.link_to_roots, seed=seed, max_nodes=nodes_per_task
        )
        links = stage(
            edges.coalesce(n_tasks).mapInArrow(merge_locally, union_find.LINK_SCHEMA)
        )
        mapping = stage(
            links.groupBy("node").agg(min_by("root", "rank").alias("component")),
            n_tasks,
        )
        labels = (
            mapping
            if labels is None
            else stage(_remap_labels(labels, "component", mapping), n_label_tasks)
        )
        forest = links.filter("node <> root").selectExpr("node AS a", "root AS b")
        edges = stage(
            _remap_labels(_remap_labels(forest, "a", mapping), "b", mapping)
            .filter("a <> b")
            .distinct(),
            n_tasks,
        )
        if not (n_edges := edges.count()):
            return labels


def _remap_labels(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, mapping.toDF(column, "new_name"), [column], "left")
    return joined.withColumn(column, coalesce("new_name", column)).drop("new_name")
