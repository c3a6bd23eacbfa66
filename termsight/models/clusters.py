"""Cluster engagement patterns with k-means on each enrollment's weekly share of page views.

Clusters are initialised from each enrollment's peak block of weeks rather than from random centroids,
which MLlib's k-means does not support. As a result, the output is deterministic, cluster numbers run
roughly from early to late activity, and the fit can only improve on the initial grouping.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, max_by, sqrt

from termsight.functions.weeks import TERM_WEEKS, feature_column, weeks_through
from termsight.keys import ENROLLMENT_KEY
from termsight.models.newton import ConvergenceError
from termsight.runtime import stage

N_CLUSTERS = 4
MAX_PASSES = 200

# Stop iterating once at most this fraction of enrollments would be reassigned to another cluster.
CONVERGENCE_TOLERANCE = 0.01

_SHARE_COLUMNS = [feature_column("share", week) for week in weeks_through(TERM_WEEKS)]

Profile = list[float]


def view_profiles(features: DataFrame) -> DataFrame:
    """Compute ``total_views`` and each week's share of the total for enrollments with page views."""
    view_columns = [feature_column("views", week) for week in weeks_through(TERM_WEEKS)]
    share_exprs = [
        f"{name} / total_views AS {share}"
        for name, share in zip(view_columns, _SHARE_COLUMNS)
    ]
    with_totals = features.selectExpr("*", f"{' + '.join(view_columns)} AS total_views")
    return with_totals.filter("total_views > 0").selectExpr(
        *ENROLLMENT_KEY, "total_views", *share_exprs
    )


def cluster_profiles(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each enrollment's cluster and distance to its centroid, and each cluster's size and centroid."""
    profiles = stage(profiles)
    assignment = _peak_block_index()
    means, _ = _cluster_means(profiles, assignment, assignment)
    for iteration in range(MAX_PASSES if means else 0):
        centroids = _reseed_empty_clusters(profiles, means)
        new_assignment = _nearest_centroid(centroids).cluster_no
        new_means, reassigned_fraction = _cluster_means(
            profiles, new_assignment, assignment
        )
        if (
            iteration > 0
            and len(centroids) == len(means)
            and reassigned_fraction <= CONVERGENCE_TOLERANCE
        ):
            break
        if iteration + 1 == MAX_PASSES:
            raise ConvergenceError(
                f"the clusters did not settle in {MAX_PASSES} passes"
            )
        assignment, means = new_assignment, new_means
    assigned = profiles.withColumn("cluster_no", assignment)
    squared_distance_exprs = [
        f"if(cluster_no = {cluster_no}, {_squared_distance_sql(mean)}, 0D)"
        for cluster_no, mean in means.items()
    ]
    distance = sqrt(expr(" + ".join(["0D", *squared_distance_exprs])))
    cluster_stats = assigned.groupBy("cluster_no").agg(
        count("*").alias("n_enrollments"),
        *[expr(f"avg({share}) AS {share}") for share in _SHARE_COLUMNS],
    )
    return (
        assigned.select(
            *ENROLLMENT_KEY, "total_views", "cluster_no", distance.alias("distance")
        ),
        cluster_stats,
    )


def _peak_block_index() -> Column:
    block_size = len(_SHARE_COLUMNS) // N_CLUSTERS
    block_sums = ", ".join(
        " + ".join(_SHARE_COLUMNS[start : start + block_size])
        for start in range(0, len(_SHARE_COLUMNS), block_size)
    )
    return expr(f"int(array_position(array({block_sums}), greatest({block_sums})) - 1)")


def _squared_distance_sql(centroid: Profile) -> str:
    return " + ".join(
        f"pow({share} - {value!r}D, 2)"
        for share, value in zip(_SHARE_COLUMNS, centroid)
    )


def _nearest_centroid(centroids: dict[int, Profile]) -> Column:
    """Return a struct with the ``squared_distance`` and ``cluster_no`` of the nearest centroid."""
    candidates = [
        f"struct({_squared_distance_sql(centroid)} AS squared_distance, {cluster_no} AS cluster_no)"
        for cluster_no, centroid in centroids.items()
    ]
    return expr(f"array_min(array({', '.join(candidates)}))")


def _cluster_means(
    profiles: DataFrame, assignment: Column, previous: Column
) -> tuple[dict[int, Profile], float]:
    """Return the mean profile of each non-empty cluster and the fraction of rows that changed cluster."""
    cluster_stats = (
        profiles.withColumns({"cluster_no": assignment, "previous": previous})
        .groupBy("cluster_no")
        .agg(
            expr(
                f"array({', '.join(f'avg({share})' for share in _SHARE_COLUMNS)}) AS mean"
            ),
            expr("count(*) AS size"),
            expr("count_if(previous <> cluster_no) AS newcomers"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.newcomers for row in cluster_stats) / max(
        sum(row.size for row in cluster_stats), 1
    )
    return {row.cluster_no: row.mean for row in cluster_stats}, reassigned_fraction


def _reseed_empty_clusters(
    profiles: DataFrame, means: dict[int, Profile]
) -> dict[int, Profile]:
    """Reseed each empty cluster with the profile farthest from its nearest centroid, unless all distances are zero."""
    centroids = dict(means)
    for cluster_no in sorted(set(range(N_CLUSTERS)) - set(means)):
        squared_distance = _nearest_centroid(centroids).squared_distance
        profile, max_squared_distance = profiles.agg(
            max_by(array(*_SHARE_COLUMNS), squared_distance), F.max(squared_distance)
        ).first()
        # Floating-point error can make the mean of identical profiles differ slightly from them.
        if max_squared_distance > 1e-24:
            centroids[cluster_no] = profile
    return centroids
