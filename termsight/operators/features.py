"""Wide weekly features: one row per enrollment and one column per measure and week.

Each feed is first aggregated to a ``FeatureBlock`` with one row per enrollment. Course-level and
account-level metrics are aggregated and joined back. This avoids the skew of a window function, which
would send all rows of a campus-wide course or a very active account to a single task.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, first, least, lit, struct, when

from termsight.functions.numbers import final_score_sql, finite_sql, score_ratio_sql
from termsight.functions.weeks import (
    TERM_WEEKS,
    count_categories,
    count_column,
    feature_column,
    split_feature_column,
    weeks_through,
)
from termsight.keys import (
    ACCOUNT_TERM_KEY,
    COURSE_TERM_KEY,
    ENROLLMENT_KEY,
    ENROLLMENT_BY_ACCOUNT_KEY,
    has_key,
)
from termsight.operators.assignments import ACCOUNT_WORKLOAD_EXPRS, current_pulls
from termsight.operators.joins import (
    broadcast_if_small,
    full_join,
    lookup_join,
    union_all,
)
from termsight.operators.partitioning import merge_by_enrollment
from termsight.runtime import stage


@dataclass(frozen=True)
class Figures:
    """Feature columns for a set of weekly measures, with one row per ``keys``."""

    keys: list[str]
    rows: DataFrame
    measures: list[str]

    def only(self, names: Sequence[str]) -> "Figures":
        return replace(
            self, measures=[measure for measure in self.measures if measure in names]
        )


@dataclass(frozen=True)
class FeatureBlock:
    """One feed's features: enrollment-level metrics (``own``) and peer-group aggregates (``peers``).

    Peer metrics apply only in weeks where the enrollment's ``marker`` measure is not null. ``members`` holds the
    keys of the enrollments that have peers, derived without computing any metrics.
    """

    weeks: range
    own: Figures
    peers: Sequence[Figures] = ()
    marker: str | None = None
    whole_term: Sequence[str] = ()
    members: DataFrame | None = None

    def only(self, *names: str) -> "FeatureBlock":
        """Return the same enrollments with only the named weekly measures, avoiding the joins for the others."""
        peers = [
            selected
            for metrics in self.peers
            if (selected := metrics.only(names)).measures
        ]
        return replace(self, own=self.own.only(names), peers=peers, whole_term=())

    def columns(self) -> dict[str, str]:
        """Map each feature column name to its SQL expression over the joined metrics."""
        own_columns = [
            feature_column(measure, week)
            for measure, week in product(self.own.measures, self.weeks)
        ]
        column_exprs = dict(zip(own_columns, own_columns))
        for measure, week in product(
            [name for metrics in self.peers for name in metrics.measures], self.weeks
        ):
            name = feature_column(measure, week)
            column_exprs[name] = (
                f"if({feature_column(self.marker, week)} IS NULL, null, {name})"
            )
        return column_exprs | {name: name for name in self.whole_term}


def assignment_block(
    pulls: DataFrame,
    last_week: int = TERM_WEEKS,
    with_final_score: bool = True,
    n_tasks: int | None = None,
) -> FeatureBlock:
    """Build assignment features from the output of ``graded_pulls``."""
    if not with_final_score:
        # Later weeks only show that the enrollment exists, so null their values and collapse them to one row.
        masked = {
            name: when(col("week") <= last_week, col(name))
            for name in pulls.drop(*ENROLLMENT_KEY).columns
        }
        pulls = pulls.withColumns(masked | {"week": least("week", lit(last_week + 1))})
    # Enrollment and peer metrics reuse this shuffle of narrow rows, which co-locates each enrollment's weeks.
    panel = current_pulls(pulls, n_tasks)
    if not with_final_score and n_tasks is None:
        # Few rows remain, so shuffle them for reuse instead of re-aggregating the feed for each set of metrics.
        panel = panel.repartition(*ENROLLMENT_BY_ACCOUNT_KEY)
    return replace(
        panel_block(panel, last_week, with_final_score),
        members=pulls.select(ENROLLMENT_KEY).distinct(),
    )


def panel_block(
    panel: DataFrame, last_week: int, with_final_score: bool
) -> FeatureBlock:
    """Build assignment features from the current rows of graded course sites."""
    weeks = weeks_through(last_week)
    workload_aggs = [
        expr(
            f"{sql.format(rows=f'FILTER (WHERE week = {week})')} AS {feature_column(measure, week)}"
        )
        for (measure, sql), week in product(ACCOUNT_WORKLOAD_EXPRS.items(), weeks)
    ]
    return FeatureBlock(
        weeks,
        own=_enrollment_assignment_metrics(panel, weeks),
        peers=[
            Figures(
                ACCOUNT_TERM_KEY,
                panel.groupBy(ACCOUNT_TERM_KEY).agg(*workload_aggs),
                list(ACCOUNT_WORKLOAD_EXPRS),
            )
        ],
        marker="n_assgn",
        whole_term=["fin_pct"] if with_final_score else [],
    )


def _enrollment_assignment_metrics(panel: DataFrame, weeks: range) -> Figures:
    """Compute per-enrollment metrics, pivoting weeks to columns so that running totals need no sort.

    A pivoted value is 0 for an absent week and NaN for a missing value, so a cumulative sum ignores
    absent weeks and propagates missing values. Week 0 holds the work that was due before week 1.
    """

    def weekly_sum_sql(name: str, week: int) -> str:
        return f"sum(coalesce({name}, double('nan'))) FILTER (WHERE week {'=' if week else '<='} {week})"

    def cumsum_sql(name: str, week: int) -> str:
        return f"({' + '.join(f'{name}_{w}' for w in range(week + 1))})"

    measures = {
        "curr_pct_score": lambda week: score_ratio_sql(
            f"score_{week}", f"pts_possible_{week}"
        ),
        "csum_pct_score": lambda week: score_ratio_sql(
            cumsum_sql("score", week), cumsum_sql("pts_possible", week)
        ),
        "late": lambda week: f"nanvl(statuslate_{week}, null)",
        "missing": lambda week: f"nanvl(statusmissing_{week}, null)",
        "csum_late": lambda week: f"nanvl({cumsum_sql('statuslate', week)}, null)",
        "csum_miss": lambda week: f"nanvl({cumsum_sql('statusmissing', week)}, null)",
    }
    column_weeks = product(
        ["pts_possible", "score", "statuslate", "statusmissing"], [0, *weeks]
    )
    agg_exprs = [
        *(
            f"coalesce({weekly_sum_sql(name, week)}, 0D) AS {name}_{week}"
            for name, week in column_weeks
        ),
        *(
            f"{weekly_sum_sql('n_assgn', week)} AS {feature_column('n_assgn', week)}"
            for week in weeks
        ),
        f"{final_score_sql('coalesce(sum(score), 0D)', 'coalesce(sum(pts_possible), 0D)')} AS fin_pct",
    ]
    feature_exprs = [
        f"if({feature_column('n_assgn', week)} IS NULL, null, {build_sql(week)}) AS {feature_column(measure, week)}"
        for (measure, build_sql), week in product(measures.items(), weeks)
    ]
    df = (
        panel.groupBy(ENROLLMENT_BY_ACCOUNT_KEY)
        .agg(*map(expr, agg_exprs))
        .selectExpr("*", *feature_exprs)
    )
    return Figures(ENROLLMENT_KEY, df, list(measures))


def page_view_block(
    page_views: DataFrame, last_week: int = TERM_WEEKS, n_tasks: int | None = None
) -> FeatureBlock:
    """Build page-view features. A missing weekly count is treated as zero, including in the averages."""
    weeks = weeks_through(last_week)
    view_columns = [feature_column("views", week) for week in weeks]
    fill_exprs = [
        f"coalesce({count_column('views', week)}, 0D) AS {name}"
        for week, name in zip(weeks, view_columns)
    ]
    cumsum_exprs = [
        f"{' + '.join(view_columns[:week])} AS {feature_column('csum_pgvw', week)}"
        for week in weeks
    ]
    counts = merged_counts(page_views, ["views"], weeks, n_tasks)
    df = counts.selectExpr(*ENROLLMENT_KEY, *fill_exprs).selectExpr("*", *cumsum_exprs)

    def compute_mean_views(measure: str, keys: list[str]) -> Figures:
        means = [
            expr(f"avg({name}) AS {feature_column(measure, week)}")
            for week, name in zip(weeks, view_columns)
        ]
        return Figures(keys, df.groupBy(keys).agg(*means), [measure])

    peers = [
        compute_mean_views("crs_avg_pgvw", COURSE_TERM_KEY),
        compute_mean_views("usr_avg_pgvw", ACCOUNT_TERM_KEY),
    ]
    own_metrics = Figures(ENROLLMENT_KEY, df, ["views", "csum_pgvw"])
    members = page_views.filter(has_key(ENROLLMENT_KEY))
    return FeatureBlock(
        weeks,
        own_metrics,
        peers,
        marker="views",
        members=members.select(ENROLLMENT_KEY).distinct(),
    )


def url_block(
    url_counts: DataFrame,
    last_week: int = TERM_WEEKS,
    beside: Sequence[FeatureBlock] = (),
    n_tasks: int | None = None,
) -> FeatureBlock:
    """Build visit-count features for each URL category in the feed. Missing weekly counts stay null.

    A category whose name collides with a measure of the ``beside`` blocks is prefixed with ``url_``.
    """
    weeks = weeks_through(last_week)
    reserved_names = {
        name
        for block in beside
        for metrics in (block.own, *block.peers)
        for name in metrics.measures
    }
    reserved_names |= {block.marker for block in beside}
    categories = count_categories(url_counts.columns, max(last_week, TERM_WEEKS))
    measures = {
        name: f"url_{name}" if name.lower() in reserved_names else name
        for name in categories
    }
    renames = {
        count_column(name, week): feature_column(measures[name], week)
        for name, week in product(measures, weeks)
    }
    df = merged_counts(url_counts, measures, weeks, n_tasks).withColumnsRenamed(renames)
    return FeatureBlock(weeks, Figures(ENROLLMENT_KEY, df, list(measures.values())))


def merged_counts(
    feed: DataFrame, categories: Iterable[str], weeks: range, n_tasks: int | None = None
) -> DataFrame:
    """Deduplicate the given weeks of a wide feed to one row per enrollment. Missing week columns are null.

    If ``n_tasks`` is set, the result is partitioned by enrollment into that many partitions.
    """
    column_names = [
        count_column(category, week) for category in categories for week in weeks
    ]
    if n_tasks is None:
        return merge_max_counts(feed, column_names)
    count_exprs = [
        name if name in feed.columns else f"double(null) AS {name}"
        for name in column_names
    ]
    valid_df = feed.filter(has_key(ENROLLMENT_KEY)).selectExpr(
        *ENROLLMENT_KEY, *count_exprs
    )
    return merge_by_enrollment(
        valid_df, lambda df: merge_max_counts(df, column_names), n_tasks
    )


def merge_max_counts(feed: DataFrame, columns: list[str]) -> DataFrame:
    """Take the maximum of each column per enrollment, since duplicate rows are partial counts of the same weeks."""
    feed_columns = set(feed.columns)
    max_exprs = [
        f"max({finite_sql(name) if name in feed_columns else 'double(null)'}) AS {name}"
        for name in columns
    ]
    return (
        feed.filter(has_key(ENROLLMENT_KEY))
        .groupBy(ENROLLMENT_BY_ACCOUNT_KEY)
        .agg(*map(expr, max_exprs))
    )


def build_feature_table(
    *blocks: FeatureBlock,
    fill: float | None = None,
    bucketed_by: list[str] | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Full outer join the blocks' features by enrollment. Missing values are null unless ``fill`` is set.

    Set ``bucketed_by`` if the feeds are bucketed identically by that key, or ``n_tasks`` if all blocks were built
    with that value. Both affect only the query plan, not the result.
    """
    if bucketed_by:
        df = _merge_blocks_by_bucket(blocks, bucketed_by)
    else:
        df = (
            _merge_blocks_by_partition(blocks, n_tasks)
            if n_tasks
            else _join_blocks(blocks)
        )
    column_exprs = {
        name: sql for block in blocks for name, sql in block.columns().items()
    }
    if fill is not None:
        column_exprs = {
            name: f"coalesce({sql}, double({fill}))"
            for name, sql in column_exprs.items()
        }
    return df.selectExpr(
        *ENROLLMENT_KEY, *[f"{sql} AS {name}" for name, sql in column_exprs.items()]
    )


def _join_blocks(blocks: Sequence[FeatureBlock]) -> DataFrame:
    # Blocks joined early are reshuffled by later joins, so join the first (widest) block last.
    df = None
    for block in reversed(blocks):
        df = (
            block.own.rows
            if df is None
            else df.join(block.own.rows, ENROLLMENT_BY_ACCOUNT_KEY, "full")
        )
        df = _with_peer_metrics(df, [block], COURSE_TERM_KEY)
    return _with_peer_metrics(df, blocks, ACCOUNT_TERM_KEY)


def _merge_blocks_by_partition(
    blocks: Sequence[FeatureBlock], n_tasks: int
) -> DataFrame:
    """Return the same rows as ``_join_blocks``, building each in the task that computes its enrollment metrics.

    Peer metrics are joined to the keys alone and repartitioned to match, so the wide rows are never shuffled.
    """
    peer_dfs = [
        lookup_join(block.members, peers.rows, peers.keys, "left").repartition(
            n_tasks, *ENROLLMENT_KEY
        )
        for block in blocks
        for peers in block.peers
    ]
    return _full_join_copartitioned([*(block.own.rows for block in blocks), *peer_dfs])


def _full_join_copartitioned(tables: Sequence[DataFrame]) -> DataFrame:
    """Full outer join co-partitioned tables without a shuffle. Each must have one row per enrollment.

    Spark loses the output partitioning of a full join, so a second one would shuffle. A union preserves the
    partitioning, and grouping the union is equivalent to the full join.
    """
    sides = {f"side_{i}": table for i, table in enumerate(tables)}
    # Alias the keys: otherwise, keys that a filter has made non-null no longer match the bucket columns in a union.
    keys = [col(name).alias(f"key_{name}") for name in ENROLLMENT_KEY]
    unioned = union_all(
        df.select(*keys, struct(*df.drop(*ENROLLMENT_KEY).columns).alias(side))
        for side, df in sides.items()
    ).withColumnsRenamed({f"key_{name}": name for name in ENROLLMENT_KEY})
    aggs = [first(side, ignorenulls=True).alias(side) for side in sides]
    return (
        unioned.groupBy(ENROLLMENT_BY_ACCOUNT_KEY)
        .agg(*aggs)
        .select(*ENROLLMENT_KEY, *(f"{side}.*" for side in sides))
    )


def _merge_blocks_by_bucket(
    blocks: Sequence[FeatureBlock], key: list[str]
) -> DataFrame:
    """Return the same rows as ``_join_blocks``, building each in the task that reads its bucket.

    Only the small course-level metrics are exchanged across buckets.
    """
    df = _full_join_copartitioned([block.own.rows for block in blocks])
    for metrics in sorted(
        (peers for block in blocks for peers in block.peers),
        key=lambda peers: peers.keys != key,
    ):
        if metrics.keys == key:
            df = df.join(metrics.rows.hint("merge"), key, "left")
        else:
            peer_df = stage(metrics.rows)
            df = df.join(
                broadcast_if_small(peer_df, peer_df.count() * len(peer_df.columns)),
                metrics.keys,
                "left",
            )
    return df


def _with_peer_metrics(
    df: DataFrame, blocks: Sequence[FeatureBlock], keys: list[str]
) -> DataFrame:
    peer_dfs = [
        peers.rows for block in blocks for peers in block.peers if peers.keys == keys
    ]
    return lookup_join(df, full_join(peer_dfs, keys), keys, "left") if peer_dfs else df


def unpivot_weeks(features: DataFrame) -> DataFrame:
    """Unpivot features to one row per ``week`` and one column per measure, keeping nulls and other columns."""
    parts = {name: split_feature_column(name) for name in features.columns}
    measures = list(dict.fromkeys(part[0] for part in parts.values() if part))
    weeks = sorted({part[1] for part in parts.values() if part})
    week_structs = ", ".join(
        f"struct({week} AS week, {', '.join(f'{feature_column(name, week)} AS {name}' for name in measures)})"
        for week in weeks
    )
    return features.selectExpr(
        *[name for name, part in parts.items() if not part],
        f"inline(array({week_structs}))",
    )
