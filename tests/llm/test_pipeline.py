"""End-to-end pipeline tests and empty-input tests for every job. Injected documents are synthetic."""

from hashlib import sha256

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from termsight.llm import jobs
from termsight.llm.labelled import in_fold
from termsight.llm.mixing import mix_sources
from termsight.sources.store import TableStore
from tests.rows import collect_by_key

LABELS = ["quality", "toxic"]
JOBS = [
    jobs.near_duplicate_components,
    jobs.quality_scores,
    jobs.shard_layout,
    jobs.toxicity_scores,
    jobs.source_mix,
    jobs.token_file_checksums,
    jobs.bpe_round_trip,
    jobs.rule_verdicts,
    jobs.tokenizer_alignment,
    corpus_pipeline.run,
]
OTHER_JOBS = [jobs.embedding_neighbors, jobs.phrase_collocations, jobs.archived_pages]


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ("documents", "labels", "embeddings", "pages"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{table}.parquet").slice(0, 0),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("job", JOBS + OTHER_JOBS, ids=lambda job: job.__name__)
def test_empty_tables_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_all_null_documents_produce_one_row_each(spark, small_dir, tmp_path, job):
    schema = pq.read_schema(f"{small_dir}/documents.parquet")
    null_docs = pa.Table.from_pylist(
        [{"doc_id": doc_id} for doc_id in [None, *range(99)]], schema
    )
    pq.write_table(null_docs, tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/labels.parquet"), tmp_path / "labels.parquet"
    )
    # The pipeline's mixing stage drops documents with no words.
    assert len(job(spark, str(tmp_path)).collect()) == (
        0 if job is corpus_pipeline.run else 100
    )


@pytest.mark.parametrize(
    ("job", "n_folds", "fold"),
    [(jobs.quality_scores, 4, 2), (jobs.toxicity_scores, 5, 0)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, medium_dir, tmp_path, job, n_folds, fold
):
    flipped = {
        name: when(in_fold(n_folds, fold), 1 - col(name)).otherwise(col(name))
        for name in LABELS
    }
    jobs.read(spark, medium_dir, "labels").withColumns(flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert collect_by_key(
        job(spark, str(tmp_path)), "doc_id", "score"
    ) == collect_by_key(job(spark, medium_dir), "doc_id", "score")


def test_resumes_after_failure_and_restarts_on_new_input(
    spark, tmp_path, output_dir, monkeypatch
):
    stage_inputs = []

    def increment_doc_id(_spark, docs, _data_dir):
        stage_inputs.append(docs.first().doc_id)
        if len(stage_inputs) == 2:
            raise OSError("stopped for the test")
        return docs.selectExpr("doc_id + 1 AS doc_id")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, increment_doc_id) for name in "abc"]
    )
    pq.write_table(pa.table({"doc_id": [0]}), tmp_path / "documents.parquet")
    with pytest.raises(OSError, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    assert corpus_pipeline.run(spark, str(tmp_path), output_dir).collect() == [
        (3,)
    ] and stage_inputs == [0, 1, 1, 2]
    pq.write_table(pa.table({"doc_id": [10]}), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path), output_dir).collect() == [(13,)]


def test_each_stage_consumes_previous_stage_output(
    spark, medium_dir, tmp_path, output_dir, byte_path, library_ids
):
    base_docs, labels = (
        pq.read_table(f"{medium_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    labelled = base_docs.to_pandas().merge(labels.to_pandas())
    clean = labelled.query("quality == 1 and toxic == 0")
    original = clean.query("lang == 'en' and n_chars > 3000").iloc[0]
    low_quality_id, toxic_id, near_duplicate_id, long_id, exact_duplicate_id = range(
        10**6, 10**6 + 5
    )
    injected = [
        {"doc_id": low_quality_id, "text": original.text.upper().replace(" ", "!! ")},
        {"doc_id": toxic_id, "text": f"{clean.text.iloc[0]} idiot stupid moron"},
        {"doc_id": near_duplicate_id, "text": f"{original.text} and more"},
        {"doc_id": long_id, "text": "\n".join(clean.text.iloc[:100])},
        {"doc_id": original.doc_id, "text": original.text},
        {"doc_id": exact_duplicate_id, "text": original.text},
        {"doc_id": None, "text": original.text},
        *(
            {"doc_id": doc_id, "text": text}
            for doc_id, text in [(-1, None), (-2, ""), (None, None)]
        ),
    ]
    docs = pa.concat_tables(
        [base_docs, pa.Table.from_pylist(injected, base_docs.schema)]
    )
    for name in ("score", "label", "size", "shard", "component_id", "ids"):
        docs = docs.append_column(name, pa.repeat("mine", len(docs)))
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")

    encoded = (
        corpus_pipeline.run(spark, str(tmp_path), output_dir).toArrow().to_pandas()
    )
    store = TableStore(spark, output_dir)
    high_quality, non_toxic, deduplicated, mixed = (
        pd.read_parquet(store.folder(name)) for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert all(
        list(output.columns) == docs.column_names
        for output in (high_quality, non_toxic, deduplicated, mixed)
    )
    assert low_quality_id not in set(high_quality.doc_id) and {
        toxic_id,
        near_duplicate_id,
        long_id,
    } <= set(high_quality.doc_id)
    assert (
        toxic_id not in set(non_toxic.doc_id)
        and clean.doc_id.isin(non_toxic.doc_id).mean() >= 0.99
    )
    assert (
        near_duplicate_id not in set(deduplicated.doc_id)
        and deduplicated.doc_id.dropna().is_unique
        and long_id in set(deduplicated.doc_id)
    )
    assert (
        set(mixed.doc_id.dropna()) < set(deduplicated.doc_id)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )
    assert sorted(encoded.decoded_sha256) == sorted(
        sha256(text.encode()).hexdigest() for text in mixed.text
    )
    assert encoded.n_tokens.sum() == sum(
        len(library_ids(byte_path, text)) for text in mixed.text
    )
    assert {exact_duplicate_id, original.doc_id} <= set(
        non_toxic.doc_id
    ) and exact_duplicate_id not in set(deduplicated.doc_id)

    mix_input = store.read("jaccard_join")
    expected = (
        mix_sources(mix_input, jobs.rotating_weights(mix_input), shard_column="shard")
        .toArrow()
        .to_pandas()
    )
    expected["position"] = expected.groupby("shard").cumcount()
    columns = ["shard", "position", "doc_id", "source"]
    pd.testing.assert_frame_equal(
        encoded[columns].sort_values(columns[:2], ignore_index=True), expected[columns]
    )
