"""Corpus pipeline: quality and toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output, and the data directory that contains the labels.
Stage output is checkpointed to Parquet, so an executor failure or an interrupted run loses at most one stage. Every
stage processes texts of any length without truncation, treats null text as empty, and returns empty output for empty
input. All stages except the last preserve their input columns, regardless of column name.
"""

import sys
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from termsight.llm.jaccard_join import drop_near_duplicates
from termsight.llm.jobs import encode_with_digests, read, rotating_weights
from termsight.llm.mixing import mix_sources, with_shard_positions
from termsight.llm.quality_ranker import fit_quality_model, filter_high_quality
from termsight.llm.toxicity import fit_toxicity_model, filter_non_toxic
from termsight.runtime import shared_dir
from termsight.session import build_session
from termsight.sources.store import TableStore
from termsight.sources.tables import fingerprint_inputs


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that the quality classifier rejects.

    Only the text is scored, so nulls in other columns are ignored and duplicate or tied rows get the same result. Rows
    exactly at the threshold are kept. All rows are kept unless the labels include both good and bad documents.
    """
    return filter_high_quality(
        docs, fit_quality_model(docs, read(spark, sf_dir, "labels"))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that the toxicity classifier rejects.

    Only the text is scored, so nulls in other columns are ignored and duplicate or tied rows get the same result. Rows
    exactly at the threshold are dropped, and rows without words are kept. All rows are kept unless the labels include
    both toxic and clean documents.
    """
    return filter_non_toxic(
        docs, fit_toxicity_model(docs, read(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Exact duplicate rows are reduced to one. Rows without words or with a null id are not clustered and are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, in shuffled shards of one file each.

    Each row is sampled zero to three times, and rows without words are never sampled. A null source counts as its own
    source. Duplicate rows and null ids get no special handling. Ties are broken by hash, so the output is deterministic.
    """
    return mix_sources(docs, rotating_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids for each row of the mix, with digests of the ids and of the decoded text.

    A trainer reads each ``shard`` ordered by ``position``. Only the input columns ``doc_id`` and ``source`` are kept,
    including null values. There is one output row per input row, duplicates included, and empty text yields no ids.
    """
    return encode_with_digests(
        with_shard_positions(docs), keep=["source", "shard", "position"]
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("jaccard_join", deduplicate),
    ("source_mix", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage is published as a table of the same name in ``output_dir``, which defaults to a new subdirectory of the
    session's shared directory. Tables are tagged with their lineage, so a rerun with the same ``output_dir`` only
    recomputes missing or stale stages.
    """
    store = TableStore(spark, output_dir or f"{shared_dir(spark)}/corpus-{uuid4().hex}")
    docs = read(spark, sf_dir, "documents")
    lineage_tag = fingerprint_inputs(spark, sf_dir, ["documents", "labels"])
    for name, apply_stage in STAGES:
        if store.tag(name) != lineage_tag:
            store.publish(name, apply_stage(spark, docs, sf_dir), tag=lineage_tag)
        docs = store.read(name)
        lineage_tag = store.folder(name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(f"usage: {sys.argv[0]} DATA_DIR OUTPUT_DIR")
    run(build_session("corpus pipeline"), *sys.argv[1:]).show()
