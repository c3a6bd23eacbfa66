"""Exact Jaccard similarity self-join of documents on their word shingles, using PartEnum signatures.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Count all signatures, and prune the sets that share too few of them to match any other set.
3. Collapse equivalent sets, which differ only in shingles unique to each, into one representative (``lead_id``).
4. Partition the representatives into bounded-size blocks, mostly co-locating near duplicates. A set is routed to a
   tile (its own block paired with another) only if it shares a signature with a set in the other block.
5. Compute exact overlaps per tile and emit one row per linked set rather than per pair. These rows span the
   connected components.

A large cluster of near duplicates is therefore split into many bounded-size tiles. When only components are needed,
sets that link to one of the cluster's few hubs (spokes) need not be compared with each other. Shingles are compared by
64-bit hash, so the probability of miscounting the overlap of two sets of ten thousand shingles is below 1e-11.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from termsight.llm.columns import text_or_empty, unused_column_name, with_struct_fields
from termsight.llm.near_copies import find_spokes, find_equivalent_sets, spoke_links
from termsight.llm.overlaps import LINK_SCHEMA, links_in_tile
from termsight.llm.partenum import PartEnum, shingle_sets
from termsight.llm.tasks import map_slices, lengths_to_offsets, make_struct_array
from termsight.operators.components import connected_components
from termsight.operators.joins import broadcast_if_small, lookup_join, with_group_totals
from termsight.operators.partitioning import estimate_task_count
from termsight.runtime import stage
from termsight.session import runtime_defaults

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_SHINGLES = 500_000
# Minimum load, in shingles, that a set adds to its block. This also bounds the number of pairs per tile.
_MIN_LOAD = 500
# Neighborhoods well below the block size limit are still split into up to this many blocks, for parallelism.
_SMALL_BLOCKS = 32
_SMALL_BLOCK_SETS = 64
_NO_HUB = -1
# Counting signatures can fill an executor's heap, so keep the Arrow buffers small during that step.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_FIELD_TYPES = {
    "n_shingles": "bigint",
    "fingerprint": "binary",
    "n_signatures": "bigint",
    "n_shared": "bigint",
    "shingles": "array<bigint>",
    "signatures": "array<bigint>",
}


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``n_links`` for each row.

    A document's shingle set contains the distinct sequences of ``shingle_words`` words in its full text, lowercased
    (ASCII only); a shorter text is a single shingle. Two documents are linked if their Jaccard similarity is greater
    than or equal to ``threshold``. ``n_links`` is the number of other rows a row links to, including exact duplicates.

    A row with null text or no words has no links and is its own component. A row with a null ``doc_id`` has no links
    and a null component. Duplicate rows link to each other, and rows that share only an id are each compared on their
    own text. Other columns are ignored, and empty input returns no rows.
    """
    return _similarity_join(
        docs, shingle_words, threshold, block_shingles, every_link=True
    )


def similarity_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the same rows as ``similarity_classes``, with ``is_linked`` instead of ``n_links``.

    Because links are not counted, each near duplicate of a text needs one comparison, regardless of how it was edited.
    """
    components = _similarity_join(
        docs, shingle_words, threshold, block_shingles, every_link=False
    )
    return components.withColumn("is_linked", col("n_links") > 0).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the minimum id in each component of ``similarity_classes``, with its columns unchanged.

    Rows with no words or a null id are always kept. Rows with the same id and text are deduplicated. If different
    texts share an id, all of them are kept when that id is the minimum of any component.
    """
    is_representative = col("doc_id") == col("component_id")
    n_tasks = estimate_task_count(docs.sparkSession, docs.count())
    duplicate_ids = stage(
        similarity_components(docs, shingle_words, threshold)
        .filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(
            bool_or(is_representative).alias("stays"),
            (count_if(is_representative & col("is_linked")) > 1).alias("repeats"),
        )
        .filter("NOT stays OR repeats"),
        n_tasks,
    )
    n_duplicate_ids, n_repeated = duplicate_ids.selectExpr(
        "count(*)", "count_if(repeats)"
    ).first()
    join_key = unused_column_name(docs, "_listed")
    digest_col = unused_column_name(docs, "_digest")
    ids_match = col("doc_id") == col(join_key)
    unique_docs = docs.join(
        broadcast_if_small(
            duplicate_ids.select("doc_id").toDF(join_key), n_duplicate_ids
        ),
        ids_match,
        "left_anti",
    )
    if not n_repeated:
        return unique_docs
    repeated_ids = broadcast_if_small(
        duplicate_ids.filter("repeats").select("doc_id").toDF(join_key), n_repeated
    )
    repeated_docs = docs.join(repeated_ids, ids_match, "left_semi").withColumn(
        digest_col, sha2(text_or_empty(), 256)
    )
    return unique_docs.union(
        repeated_docs.dropDuplicates(["doc_id", digest_col]).drop(digest_col)
    )


def _similarity_join(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    block_shingles: int,
    every_link: bool,
) -> DataFrame:
    """Run the similarity self-join. If ``every_link`` is False, find only enough links to span each component."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    scheme = PartEnum(Fraction(threshold).limit_denominator(10**6))

    def with_shingle_fields(texts: DataFrame, *fields: str) -> DataFrame:
        return with_struct_fields(
            texts, _shingle_set_struct(scheme, shingle_words, fields)
        ).drop("text")

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    is_eligible = isnotnull("doc_id") & (col("n_shingles") > 0)
    profiles = with_shingle_fields(
        texts, "n_shingles", "fingerprint", "n_signatures", "n_shared"
    )
    profiles = stage(
        profiles.withColumn("fingerprint", when(is_eligible, col("fingerprint")))
    )
    n_class_tasks = estimate_task_count(docs.sparkSession, profiles.count())
    classes = stage(
        profiles.filter(isnotnull("fingerprint"))
        .groupBy("fingerprint", "n_shingles", "n_signatures", "n_shared")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"))
        .withColumn("set_id", monotonically_increasing_id()),
        n_class_tasks,
    )

    # Recompute signatures instead of staging them, since they would use as much disk space as the texts.
    with runtime_defaults(docs.sparkSession, _SMALL_BATCH_CONF):
        doc_signatures = with_shingle_fields(
            texts.filter(isnotnull("doc_id")), "signatures"
        )
        candidates = stage(
            _filter_candidate_classes(classes, doc_signatures), n_class_tasks
        )
    # The many remaining steps process only the candidates, so base the task count on their size.
    n_candidates, n_shingles = candidates.selectExpr(
        "count(*)", "coalesce(sum(n_shingles), 0)"
    ).first()
    n_tasks = estimate_task_count(docs.sparkSession, n_shingles)
    candidate_lookup = broadcast_if_small(
        candidates.withColumnRenamed("fingerprint", "wanted"), n_candidates
    )
    sets = with_shingle_fields(
        texts.join(candidate_lookup, "doc_id"), "fingerprint", "shingles", "signatures"
    )
    sets = stage(
        sets.filter("fingerprint = wanted")
        .drop("fingerprint", "wanted")
        .dropDuplicates(["set_id"]),
        n_tasks,
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return links_in_tile(tile, scheme.threshold)

    equivalent_sets = find_equivalent_sets(sets, scheme.threshold, n_tasks)
    representatives = equivalent_sets.filter("set_id = lead_id").selectExpr(
        "set_id", "n_own", "leeway", "n_together AS n_copies"
    )
    neighbors = _assign_neighborhoods(
        stage(
            representatives.join(sets.drop("n_copies", "shingles"), "set_id"), n_tasks
        ),
        n_tasks,
    )
    spokes = (
        None
        if every_link
        else find_spokes(neighbors, sets, scheme.threshold, _SMALL_BLOCK_SETS, n_tasks)
    )
    routes = _routes(neighbors, spokes, block_shingles)
    tiles = routes.join(representatives, "set_id").join(
        sets.select("set_id", "shingles"), "set_id"
    )
    tiles = tiles.select(
        "set_id",
        "n_copies",
        "shingles",
        "block",
        explode("other_blocks").alias("other"),
    )
    tiles = tiles.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    links = tiles.groupBy("low", "high").applyInArrow(verify_tile, LINK_SCHEMA)
    links = stage(
        links if spokes is None else links.union(spoke_links(spokes).coalesce(n_tasks))
    ).coalesce(n_tasks)
    return lookup_join(
        profiles,
        _assign_components(classes, equivalent_sets, links, n_class_tasks),
        ["fingerprint"],
        "left",
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _shingle_set_struct(
    scheme: PartEnum, shingle_words: int, fields: tuple[str, ...]
) -> Column:
    """Build a struct column with the requested ``_FIELD_TYPES`` fields, computed from each text's shingle set."""

    def compute_fields(texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(texts, shingle_words)
        field_builders: dict[str, Callable[[], list | pa.Array]] = {
            "n_shingles": lambda: [len(shingles) for shingles in sets],
            "fingerprint": lambda: [
                xxhash.xxh3_128_digest(shingles) for shingles in sets
            ],
            "n_signatures": lambda: [
                len(scheme.signatures(shingles)) for shingles in sets
            ],
            "n_shared": lambda: [scheme.n_shared(len(shingles)) for shingles in sets],
            "shingles": lambda: _to_list_array(sets),
            "signatures": lambda: _to_list_array(
                [scheme.signatures(shingles) for shingles in sets]
            ),
        }
        return make_struct_array(**{name: field_builders[name]() for name in fields})

    return map_slices(
        text_or_empty(),
        compute_fields,
        ", ".join(f"{name} {_FIELD_TYPES[name]}" for name in fields),
    )


def _to_list_array(hash_arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(hashes) for hashes in hash_arrays]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(hash_arrays).view(np.int64))


def _filter_candidate_classes(
    classes: DataFrame, doc_signatures: DataFrame
) -> DataFrame:
    """Return the classes that share enough signatures with other classes to have a possible match.

    A signature is unique to a class if its minimum ``doc_id`` and document count equal those of the class. One
    aggregation is therefore enough, however common the signature is, with no join back to the documents. Classes
    represented by the same id cannot be distinguished this way, so they are always kept.
    """
    unshared_counts = (
        doc_signatures.select("doc_id", explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"))
        .groupBy("doc_id", "n_copies")
        .agg(count("*").alias("n_unshared"))
    )
    return (
        with_group_totals(classes, ["doc_id"], count("*").alias("n_classes"))
        .join(unshared_counts, ["doc_id", "n_copies"], "left")
        .filter("n_classes > 1 OR n_signatures - coalesce(n_unshared, 0) >= n_shared")
        .select("set_id", "doc_id", "fingerprint", "n_copies", "n_shingles", "n_shared")
    )


def _assign_neighborhoods(sets: DataFrame, n_tasks: int) -> DataFrame:
    """Return ``set_id``, ``load``, the rarest ``signatures`` and a ``neighborhood`` for each set that can still match.

    This applies prefix filtering: matching sets share ``n_shared`` signatures, so the rarest of those remains after
    each set drops its ``n_shared - 1`` most common ones. That stops boilerplate from generating candidates. The
    ``leeway`` filter does the same for short templated texts, which share signatures even when their filled-in words
    rule out a match. Among the sets that share a remaining signature, the one with the fewest unique shingles (most
    likely the original) provides the neighborhood id. ``oddness`` is a sort key that orders sets by unique shingle
    count, then by the rarity of their rarest signature.
    """
    rank = expr(
        "shiftleft(n_own, 32) | shiftrightunsigned(xxhash64(set_id), 32) AS rank"
    )
    postings = sets.select(
        "set_id", "n_own", "leeway", rank, explode("signatures").alias("signature")
    )
    buckets = postings.groupBy("signature").agg(
        count("*").alias("n_sets"),
        struct(
            F.min("rank").alias("rank"), min_by("set_id", "rank").alias("set_id")
        ).alias("central"),
        F.min("n_own").alias("fewest_own"),
    )
    return stage(
        lookup_join(postings, buckets.filter("n_sets > 1"), ["signature"])
        .filter("fewest_own <= leeway")
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("n_sets", "signature", "central"))).alias(
                "buckets"
            )
        )
        .join(sets.select("set_id", "n_shingles", "n_shared", "n_own"), "set_id")
        .filter("size(buckets) >= n_shared")
        .withColumn(
            "buckets", expr("slice(buckets, 1, int(size(buckets) - n_shared + 1))")
        )
        .select(
            "set_id",
            expr("struct(n_own, -buckets[0].n_sets AS rarity) AS oddness"),
            greatest("n_shingles", lit(_MIN_LOAD)).alias("load"),
            col("buckets.signature").alias("signatures"),
            array_min("buckets.central")["set_id"].alias("neighborhood"),
        ),
        n_tasks,
    )


def _routes(
    neighbors: DataFrame, spokes: DataFrame | None, block_shingles: int
) -> DataFrame:
    """Return each ``set_id``, its ``block`` and the ``other_blocks`` (including its own) it shares a signature with.

    Each neighborhood is hash-partitioned into as many blocks as its size requires. Spokes of the same hub get
    dedicated blocks and are not compared against those blocks.
    """
    if spokes is None:
        neighbors = neighbors.withColumn("hub_id", lit(_NO_HUB))
    else:
        neighbors = neighbors.join(spokes, "set_id", "left").fillna(_NO_HUB, "hub_id")
    group_keys = ["neighborhood", "hub_id"]
    min_blocks = least(
        count_if(col("hub_id") == _NO_HUB) / _SMALL_BLOCK_SETS, lit(_SMALL_BLOCKS)
    )
    n_blocks = ceil(greatest(F.sum("load") / block_shingles, min_blocks)).alias(
        "n_blocks"
    )
    postings = with_group_totals(neighbors, group_keys, n_blocks).select(
        "set_id",
        "hub_id",
        xxhash64(*group_keys, pmod(xxhash64("set_id"), "n_blocks")).alias("block"),
        explode("signatures").alias("signature"),
    )
    # One block list per signature and hub avoids join fan-out. Most of a set's signatures have identical lists.
    blocks_by_signature = (
        postings.groupBy("signature")
        .agg(sort_array(collect_set(struct("block", "hub_id"))).alias("met"))
        .withColumn("hub_id", explode(array_distinct("met.hub_id")))
        .withColumn(
            "blocks",
            expr(
                f"filter(met, other -> hub_id = {_NO_HUB} OR other.hub_id <> hub_id).block"
            ),
        )
        .filter("size(blocks) > 0")
        .drop("met")
    )
    other_blocks = array_distinct(flatten(collect_set("blocks"))).alias("other_blocks")
    return (
        lookup_join(postings, blocks_by_signature, ["signature", "hub_id"])
        .groupBy("set_id", "block")
        .agg(other_blocks)
    )


def _assign_components(
    classes: DataFrame, equivalent_sets: DataFrame, links: DataFrame, n_tasks: int
) -> DataFrame:
    """Return ``fingerprint``, ``component_id`` and ``n_links`` for each class with a link or an exact duplicate."""
    edges = links.filter("set_id <> root_id").selectExpr("set_id AS a", "root_id AS b")
    representative_components = (
        links.groupBy(col("set_id").alias("lead_id"))
        .agg(F.sum("n_links").alias("n_links"))
        .join(
            connected_components(edges).withColumnRenamed("node", "lead_id"),
            "lead_id",
            "left",
        )
    )
    set_components = lookup_join(
        equivalent_sets, representative_components, ["lead_id"], "left"
    ).selectExpr(
        "set_id",
        "coalesce(n_links, 0) + n_twin_links AS n_links",
        "coalesce(component, lead_id) AS component",
    )
    members = stage(
        classes.join(set_components.filter("n_links > 0"), "set_id", "left")
        .withColumn("n_links", expr("coalesce(n_links, 0) + n_copies - 1"))
        .filter("n_links > 0")
        .select(
            "fingerprint",
            "doc_id",
            "n_links",
            coalesce("component", "set_id").alias("component"),
        ),
        n_tasks,
    )
    min_doc_id = F.min("doc_id").alias("component_id")
    return with_group_totals(members, ["component"], min_doc_id).select(
        "fingerprint", "component_id", "n_links"
    )
