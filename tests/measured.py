"""Helpers that run a query and read metrics from its executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def count_scanned_rows(df: DataFrame) -> int:
    return _sum_metric(df, "Scan parquet", "numOutputRows")


def count_shuffled_rows(df: DataFrame) -> int:
    return _sum_metric(df, "Exchange", "shuffleRecordsWritten")


def get_max_shuffle_columns(df: DataFrame) -> int:
    """Run the query and return the maximum number of columns in any shuffle."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return max(node.output().size() for node in nodes if node.nodeName() == "Exchange")


def _sum_metric(df: DataFrame, node_name: str, metric: str) -> int:
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName().startswith(node_name)
    )


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))
