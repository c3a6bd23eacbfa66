"""Exact optimizations that avoid all-pairs comparison within large groups of near-duplicates."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    lit,
    size,
    struct,
    when,
)

from termsight.operators.components import connected_components
from termsight.operators.joins import lookup_join, union_all, with_group_totals
from termsight.operators.key_set import KeySet
from termsight.runtime import stage

# Sets left unmatched after this many hubs are still compared exactly, in tiles.
MAX_HUBS = 8

# The two halves of a set's 128-bit digest, each the XOR of one hash per shingle.
_DIGEST_HASHES = {"low": "shingle", "high": "xxhash64(shingle)"}


def find_equivalent_sets(
    sets: DataFrame, threshold: Fraction, n_tasks: int
) -> DataFrame:
    """Group equal-sized sets that differ only in their unique shingles (those found in no other set).

    Equivalent sets, such as copies of a page with different serial numbers, have the same overlap with every other
    set. Only one representative per group needs to be joined, and links within the group follow from the set sizes.

    ``sets`` has ``set_id``, ``n_copies``, ``n_shingles`` and ``shingles``. Returns a row for each set that could have
    a match, with ``set_id``, ``lead_id`` (the representative), ``n_own`` (unique shingle count), ``leeway`` (the
    maximum unique shingle count of a match), ``n_together`` (documents in the group) and ``n_twin_links`` (documents
    in the group's other sets that this set links to).
    """
    unique_stats = (
        sets.select("set_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), count("*").alias("n_sets"))
        .filter("n_sets = 1")
        .groupBy("set_id")
        .agg(
            count("*").alias("n_own"),
            *(
                F.expr(f"bit_xor({expr}) AS own_{half}")
                for half, expr in _DIGEST_HASHES.items()
            ),
        )
    )
    digest_exprs = [
        f"aggregate(shingles, 0L, (so_far, shingle) -> so_far ^ {expr}) AS {half}"
        for half, expr in _DIGEST_HASHES.items()
    ]
    max_unique_in_match = F.expr(
        f"(n_shingles - n_own) * {threshold.denominator} div {threshold.numerator} - n_shingles"
    )
    shared_digests = stage(
        sets.selectExpr("set_id", "n_copies", "n_shingles", *digest_exprs)
        .join(unique_stats, "set_id", "left")
        .fillna(0)
        .withColumns(
            {"leeway": max_unique_in_match}
            | {half: F.expr(f"{half} ^ own_{half}") for half in _DIGEST_HASHES}
        )
        .filter("leeway >= 0"),
        n_tasks,
    )
    group_aggs = F.min("set_id").alias("lead_id"), F.sum("n_copies").alias("n_together")
    are_linked = _is_similar(
        F.expr("n_shingles - n_own"), 2 * col("n_shingles"), threshold
    )
    n_group_links = (
        when(are_linked, F.expr("n_together - n_copies"))
        .otherwise(0)
        .alias("n_twin_links")
    )
    equivalent_sets = with_group_totals(
        shared_digests, ["n_shingles", "n_own", *_DIGEST_HASHES], *group_aggs
    )
    return stage(
        equivalent_sets.select(
            "set_id", "lead_id", "n_own", "leeway", "n_together", n_group_links
        ),
        n_tasks,
    )


def find_spokes(
    neighbors: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    max_sets: int,
    n_tasks: int,
) -> DataFrame | None:
    """Return ``set_id`` and ``hub_id`` for the spokes: the ``neighbors`` known to be connected to a hub.

    Comparing spokes of the same hub cannot change the connected components. In a neighborhood with more than
    ``max_sets`` sets, the one with the lowest ``oddness`` becomes the hub and every set is compared with it. This
    repeats on the unmatched sets while more than ``max_sets`` remain, until two consecutive hubs each match at most
    ``max_sets`` sets. Hubs that share a spoke or a link are merged. Returns None if no neighborhood is oversized.
    """
    members = neighbors.select("set_id", "neighborhood", "oddness")
    links = []
    hubs = stage(
        _oversized_neighborhoods(members, max_sets).withColumn("n_failures", lit(0)),
        n_tasks,
    )
    while len(links) < MAX_HUBS and not hubs.isEmpty():
        pairs = stage(
            lookup_join(members, hubs, ["neighborhood"]).select("set_id", "hub_id"),
            n_tasks,
        )
        links.append(_filter_similar_pairs(pairs, sets, threshold, n_tasks))
        hubs = stage(
            _oversized_neighborhoods(
                members.join(union_all(links), "set_id", "left_anti"), max_sets
            )
            .join(
                hubs.selectExpr("neighborhood", "n_sets AS n_before", "n_failures"),
                "neighborhood",
            )
            .withColumn(
                "n_failures",
                F.expr(f"if(n_before - n_sets > {max_sets}, 0, n_failures + 1)"),
            )
            .filter("n_failures < 2"),
            n_tasks,
        )
    if not links:
        return None
    spokes = union_all(links)
    hub_links = _filter_similar_pairs(
        _find_overlapping_hubs(neighbors, spokes, n_tasks), sets, threshold, n_tasks
    )
    if len(links) == 1 and hub_links.isEmpty():
        return spokes
    components = connected_components(spokes.union(hub_links).toDF("a", "b"))
    return components.selectExpr("node AS set_id", "component AS hub_id")


def _oversized_neighborhoods(members: DataFrame, max_sets: int) -> DataFrame:
    hub_id = F.min(struct("oddness", "set_id"))["set_id"].alias("hub_id")
    return (
        members.groupBy("neighborhood")
        .agg(count("*").alias("n_sets"), hub_id)
        .filter(col("n_sets") > max_sets)
    )


def _find_overlapping_hubs(
    neighbors: DataFrame, spokes: DataFrame, n_tasks: int
) -> DataFrame:
    """Pair each hub (as ``set_id``) with the smallest hub id per signature their spokes share, excluding itself."""
    hub_signatures = (
        spokes.join(neighbors, "set_id")
        .select("hub_id", explode("signatures").alias("signature"))
        .distinct()
    )
    overlaps = with_group_totals(
        hub_signatures, ["signature"], F.min("hub_id").alias("least")
    ).filter("hub_id <> least")
    return stage(
        overlaps.selectExpr("hub_id AS set_id", "least AS hub_id").distinct(), n_tasks
    )


def _filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction, n_tasks: int
) -> DataFrame:
    shingles = sets.select("set_id", "shingles")
    hub_ids = KeySet(pairs.select("hub_id").distinct().coalesce(n_tasks), "hub_id")
    hub_shingles = hub_ids.keep(shingles.toDF("hub_id", "of_hub"))
    overlap = size(array_intersect("shingles", "of_hub"))
    size_sum = size("shingles") + size("of_hub")
    candidates = lookup_join(
        pairs.join(KeySet(pairs, "set_id").keep(shingles), "set_id"),
        hub_shingles,
        ["hub_id"],
    )
    return stage(
        candidates.filter(_is_similar(overlap, size_sum, threshold)).select(
            "set_id", "hub_id"
        ),
        n_tasks,
    )


def spoke_links(spokes: DataFrame) -> DataFrame:
    """Return spoke-to-hub links as ``set_id``, ``root_id`` and ``n_links`` rows for both endpoints."""
    links = spokes.filter("set_id <> hub_id").selectExpr(
        "set_id", "hub_id AS root_id", "1L AS n_links"
    )
    return links.union(
        links.groupBy("root_id").count().select("root_id", "root_id", "count")
    )


def _is_similar(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether the Jaccard similarity, ``overlap / (size_sum - overlap)``, is at least ``threshold``."""
    overlap = overlap.cast("bigint")
    size_sum = size_sum.cast("bigint")
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= size_sum * threshold.numerator
    )
