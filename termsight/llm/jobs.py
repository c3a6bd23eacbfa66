"""One job per operator. Each takes a SparkSession and a data directory and returns a report on the full corpus.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) for a subset of
the documents, ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    row_number,
    sha2,
    size,
)

from termsight.llm import bpe, warc
from termsight.llm.alignment import align_tokens, with_link_support
from termsight.llm.collocations import top_collocations, score_collocations
from termsight.llm.itemsets import find_frequent_phrases
from termsight.llm.jaccard_join import similarity_components
from termsight.llm.labelled import in_fold
from termsight.llm.mixing import plan_mix
from termsight.llm.neighbors import nearest_neighbors
from termsight.llm.pieces import resolve_tokenizer_path
from termsight.llm.quality_ranker import fit_quality_model, score_quality
from termsight.llm.quality_rules import apply_rules, fit_log_ratios
from termsight.llm.sharding import assign_shards
from termsight.llm.token_files import write_token_files
from termsight.llm.toxicity import fit_toxicity_model, score_toxicity
from termsight.operators.joins import broadcast_if_small
from termsight.runtime import shared_dir, stage
from termsight.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3, 1, ... to the sources, sorted by name with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().withColumn("weight", source_index % 3 + 1)


def embedding_neighbors(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbors of each one whose id is divisible by ``every``."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbors(
        embeddings.filter(col("vec_id") % every == 0), embeddings, k
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's shingle count, near-duplicate component and whether it has any near duplicates."""
    return similarity_components(
        read(spark, data_dir, "documents"), shingle_words, threshold
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score every document. One of four folds is ``held_out`` for evaluation."""
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    model = fit_quality_model(
        docs, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model and score every document. One of five folds is ``held_out`` for evaluation."""
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def shard_layout(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Return each document's shard and slot, with a checksum of its text after sharding (0 for null text).

    ``law`` records that shards are balanced by bytes. This strategy does not guarantee where a document is placed
    when a shard is added, so ``grown_shard`` is null.
    """
    return assign_shards(read(spark, data_dir, "documents"), n_shards).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix using ``rotating_weights`` and return the word count sampled from each document."""
    docs = read(spark, data_dir, "documents")
    n_sampled_words = col("size") * size("shards")
    return plan_mix(docs, rotating_weights(docs)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "shards",
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    end_id: int = 2,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, token count and checksum.

    ``folder`` defaults to a new directory under the session's shared directory.
    """
    folder = folder or f"{shared_dir(spark)}/token-files-{uuid4().hex}"
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files = write_token_files(
        read(spark, data_dir, "documents"), folder, tokenizer_path, end_id
    )
    return token_files.documents(packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded text."""
    return encode_with_digests(read(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def encode_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Tokenize the documents and compute SHA-256 digests of the comma-separated ids and the decoded text.

    Returns ``doc_id``, ``n_tokens``, both digests, ``ids`` and the columns listed in ``keep``.
    """
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(docs, tokenizer_path).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
        *keep,
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality rule metrics and results per document, using documents labelled as good as the trusted set."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = read(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    trusted_docs = docs.join(
        broadcast_if_small(trusted_ids, trusted_ids.count()), "doc_id", "left_semi"
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    rule_results = apply_rules(docs, fit_log_ratios(trusted_docs, docs))
    return rule_results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "log_ratio"
    )


def phrase_collocations(
    spark: SparkSession, data_dir: str, per_language: int = 2_000
) -> DataFrame:
    """Return the top two- and three-word collocations per language, among phrases that occur at least ten times."""
    counts = find_frequent_phrases(
        read(spark, data_dir, "documents"), min_count=10, max_words=3
    )
    return top_collocations(
        score_collocations(counts, covered_percent=50), per_language
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    min_payload_bytes: int = 0,
    folder: str | None = None,
) -> DataFrame:
    """Write all pages to WARC archives, deduplicate them, and read them back to report how each page is stored.

    Archives are written to ``captured`` and ``deduplicated`` under ``folder``, which defaults to a new directory
    under the session's shared directory.
    """
    folder = folder or f"{shared_dir(spark)}/archives-{uuid4().hex}"
    captured_dir = f"{folder}/captured"
    deduplicated_dir = f"{folder}/deduplicated"
    warc.write_responses(read(spark, data_dir, "pages"), captured_dir, level=1)
    warc.deduplicate_archives(spark, captured_dir, deduplicated_dir, min_payload_bytes)
    records = warc.resolve_revisits(
        stage(warc.read_archives(spark, deduplicated_dir, with_payload=False))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report the corpus-wide support for its links."""
    tokenizer_paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    aligned = align_tokens(read(spark, data_dir, "documents"), *tokenizer_paths)
    with_digests = aligned.withColumn(
        "groups_sha256", expr("if(n_groups > 0, sha2(groups, 256), '')")
    ).drop("groups")
    return with_link_support(with_digests).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
