"""Tests for per-source targets, the quota splitting tree and the resulting source mix."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from termsight.llm import jobs
from termsight.llm.mixing import mix_sources, plan_mix, source_targets
from termsight.llm.splitting_tree import sample_hypergeometric, split_quotas
from termsight.runtime import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    preserves_input_columns,
    get_query_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import collect_by_key

WEIGHTS_SCHEMA = "source string, weight double"
SOURCES = ["web"] * 6 + ["books", "books", "code", None]
SAMPLE_DOCS = [
    (doc_id, generate_text(doc_id % 97, doc_id), SOURCES[doc_id % 10])
    for doc_id in range(6_000)
]


@pytest.fixture(scope="module")
def weights(spark):
    return create_small_dataframe(
        spark,
        [("web", 1.0), ("books", 3.0), ("code", 5.0), (None, 1.5)],
        WEIGHTS_SCHEMA,
    )


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    sizes = [
        ("a", 10),
        ("b", 100),
        ("c", 1_000),
        (None, 1_000),
        ("empty", 0),
        ("unwanted", 50),
    ]
    sizes = create_small_dataframe(spark, sizes, "source string, source_size bigint")
    weight_rows = [
        ("a", 4.0),
        ("b", 1.0),
        ("b", 1.0),
        ("c", 1.0),
        (None, 2.0),
        ("empty", 1.0),
    ]
    weights = create_small_dataframe(
        spark, [*weight_rows, ("unwanted", None), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    assert collect_by_key(
        source_targets(sizes, weights, 1_230, 3), "source", "target"
    ) == pytest.approx(
        {"a": 30, "b": 300, "c": 300, None: 600, "empty": 0, "unwanted": 0}
    )
    assert (
        sum(
            collect_by_key(
                source_targets(sizes, weights, 10**6, 3), "source", "target"
            ).values()
        )
        == 3 * 2_110
    )


@pytest.mark.parametrize(
    ("population", "marked", "draws"),
    [(20, 7, 12), (10, 9, 8), (2_000, 900, 600), (0, 0, 0)],
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    sample = sample_hypergeometric(
        *(lit(n).cast("bigint") for n in (population, marked, draws)), col("id")
    )
    observed = dict(
        spark.range(10_000).groupBy(sample.alias("taken")).count().collect()
    )
    n_combinations = [
        math.comb(marked, k) * math.comb(population - marked, draws - k)
        for k in range(draws + 1)
    ]
    assert all(n_combinations[k] for k in observed)
    errors = [
        observed.get(k, 0) / 10_000 - n / math.comb(population, draws)
        for k, n in enumerate(n_combinations)
    ]
    assert np.abs(np.cumsum(errors)).max() < 0.02


@pytest.mark.parametrize("n_shards", [1, 200])
def test_split_quotas_assigns_each_draw_once_to_balanced_shards(spark, n_shards):
    quotas = {1: 30_000, 2: 0, 3: 10_000, 4: 7}
    ranges = split_quotas(
        create_small_dataframe(
            spark, list(quotas.items()), "source_id int, quota bigint"
        ),
        n_shards,
        0,
    ).toPandas()
    for source, quota in quotas.items():
        source_ranges = ranges[ranges.source_id == source].sort_values("first")
        assert [*source_ranges["first"], quota] == [0, *source_ranges.n_draws.cumsum()]
    totals = ranges.groupby("shard").n_draws.sum()
    assert len(totals) == n_shards and totals.max() - totals.min() <= 1
    if n_shards > 1:
        assert ranges.n_draws[ranges.source_id == 3].var() == pytest.approx(
            200 * 0.25 * 0.75, rel=0.3
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_mix_is_deterministic_and_meets_targets_in_every_shard(spark, weights, capsys):
    planned = (
        plan_mix(documents(spark, SAMPLE_DOCS), weights, n_shards=4)
        .toPandas()
        .fillna("null")
    )
    planned["n_copies"] = planned.shards.map(len)
    for _, rows in planned[planned["size"] > 0].groupby("source"):
        assert abs(rows["size"] @ rows.n_copies - rows.target.iloc[0]) <= 1
        assert rows.n_copies.max() <= min(3, rows.n_copies.min() + 1)

    mixed = mix_sources(
        documents(spark, SAMPLE_DOCS, partitions=7),
        weights,
        n_shards=4,
        shard_column="shard",
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(mixed, capsys))
    rows = mixed.toPandas()
    assignments = [
        (row.doc_id, shard) for row in planned.itertuples() for shard in row.shards
    ]
    assert Counter(zip(rows.doc_id, rows.shard)) == Counter(assignments)
    assert (rows.shard.diff() != 0).sum() == 4 and (
        rows.source != rows.source.shift()
    ).mean() > 0.5
    assert (rows.source == "code").groupby(rows.shard).mean().between(0.15, 0.45).all()


def test_mix_matches_reference_redistribution_loop(spark):
    source_weights = {"web": 1.0, "books": 5.0, "code": 20.0, None: 1.0}
    rows = SAMPLE_DOCS[:1_500] + SAMPLE_DOCS[:300]
    sizes = {
        source: sum(
            len(text.split()) for _, text, doc_source in rows if doc_source == source
        )
        for source in source_weights
    }
    targets, over_cap = {}, [None]
    while over_cap:
        per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            source_weights[s] for s in source_weights.keys() - targets
        )
        over_cap = [
            source
            for source in source_weights.keys() - targets
            if source_weights[source] * per_weight > 3 * sizes[source]
        ]
        targets |= {source: 3 * sizes[source] for source in over_cap}
    assert list(targets) == ["code"]
    targets = {
        source: weight * per_weight for source, weight in source_weights.items()
    } | targets

    weights = create_small_dataframe(
        spark, list(source_weights.items()), WEIGHTS_SCHEMA
    )
    mixed, repartitioned = (
        mix_sources(documents(spark, rows, n), weights, n_shards=3).collect()
        for n in (1, 5)
    )
    sampled_sizes = {
        source: sum(len(row.text.split()) for row in mixed if row.source == source)
        for source in source_weights
    }
    assert sampled_sizes == pytest.approx(targets, abs=1) and mixed == repartitioned


def test_heavily_duplicated_row_is_partially_sampled(spark, weights):
    docs = documents(
        spark, [*SAMPLE_DOCS[:2_000], *[(None, generate_text(50, 1), "web")] * 1_000]
    )
    web = plan_mix(docs, weights).where("source = 'web'").toPandas()
    assert web["size"] @ web.shards.map(len) == pytest.approx(web.target[0], abs=50)


def test_handles_edge_case_rows_and_preserves_conflicting_columns(spark, weights):
    rows = [
        (1, None, "web"),
        (2, " \n", "books"),
        (3, LONG_TEXT, "web"),
        *[(4, "a b", None)] * 2,
        (5, "x", "other"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows),
        "size",
        "target",
        "shards",
        "shard",
        "copy",
        "weight",
        "others",
    )
    planned = plan_mix(docs, weights).drop("text")
    assert sorted(
        (row.doc_id, row.size, len(row.shards)) for row in planned.collect()
    ) == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 900_000, 1),
        (4, 2, 3),
        (4, 2, 3),
        (5, 1, 0),
    ]
    assert preserves_input_columns(planned)
    mixed = mix_sources(docs, weights)
    assert mixed.dtypes == docs.dtypes and Counter(
        row.doc_id for row in mixed.drop("text").collect()
    ) == {3: 1, 4: 6}


def test_job_assigns_source_weights_round_robin(spark, medium_dir):
    rows = jobs.source_mix(spark, medium_dir).toPandas()
    sources = rows.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), largest=("size", "max")
    )
    source_weights = np.arange(len(sources)) % 3 + 1
    np.testing.assert_allclose(
        sources.target, rows["size"].sum() * source_weights / source_weights.sum()
    )
    assert ((sources.taken - sources.target).abs() <= sources.largest / 2).all()
    assert (rows.taken <= 3 * rows["size"]).all()
