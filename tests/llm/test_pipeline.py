"""Tests for the output of each corpus pipeline stage, including edge cases and empty input."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from starmart.storage.scratch import materialize
from tests.llm.support import (
    create_documents_df,
    make_low_quality_text,
    odd_rows,
    prose,
    public_encoder,
)
from tests.support import assert_same_rows, collect_rows


def write_labels(data_dir, labels: dict[int, int]) -> None:
    columns = {"doc_id": list(labels), "quality": list(labels.values())}
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(pa.table(columns, schema), data_dir / "labels.parquet")


def test_each_stage_filters_expected_documents(spark, tmp_path):
    clean = {n: prose(n, 3 * n - 280) for n in range(100, 220)}
    short = {n: prose(n, 8) for n in range(220, 240)}
    low_quality = {n: make_low_quality_text(n) for n in range(300, 380)}
    duplicates = {400: clean[200], 401: f"{clean[200]} An addition."}
    write_labels(
        tmp_path, {n: int(n < 300) for n in clean | short | low_quality if n % 5}
    )

    docs_df = create_documents_df(
        spark, [*odd_rows(), *(clean | short | low_quality | duplicates).items()]
    )
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage[name] = {
            doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id"))
        }

    expected_texts = clean | {
        doc_id: text for doc_id, text in odd_rows() if doc_id in (5, 8, None)
    }
    assert not ids_by_stage["quality_classifier"] & set(low_quality)
    assert ids_by_stage["quality_classifier"] & set(short)
    assert ids_by_stage["quality_rules"] == {*expected_texts, *duplicates, 6}
    assert ids_by_stage["jaccard_join"] == set(expected_texts)
    token_counts = [
        (n, len(public_encoder().encode_ordinary(text)) + 1)
        for n, text in expected_texts.items()
    ]
    assert_same_rows(docs_df.groupBy("doc_id").sum("n_tokens"), token_counts)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
