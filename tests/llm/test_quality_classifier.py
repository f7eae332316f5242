"""Tests for the quality classifier's held-out accuracy and probability calibration."""

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.networks import sigmoid
from starmart.llm.quality_classifier import (
    TwoLayerNetwork,
    document_quality,
    fit_quality_model,
    fit_temperature,
    with_quality_score,
)
from starmart.llm.random_indexing import fit_word_vectors
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_low_quality_text,
    odd_rows,
    prose,
    get_preserved_columns,
)
from tests.support import get_physical_plan, collect_rows, read_table_as_dicts

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_as_dicts(sample_dir, "labels")
    }
    actual = collect_rows(document_quality(spark, sample_dir))
    assert len(actual) == len(read_table_as_dicts(sample_dir, "documents"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in actual
    )
    for label in (0, 1):
        is_correct = [
            row[3] == label for row in actual if row[1] and labels.get(row[0]) == label
        ]
        assert np.mean(is_correct) > 0.9


def test_handles_edge_case_documents_and_labels(spark):
    training_rows = [
        (n, make_low_quality_text(n // 2) if n % 2 else prose(n, 5 * n - 490))
        for n in range(100, 220)
    ]
    edge_case_labels = [(None, 1), (3, None), (4, 7), (5, 1), (5, 1), (999, 0)]
    labels_df = create_documents_df(
        spark,
        [(n, 1 - n % 2) for n, _ in training_rows] + edge_case_labels,
        LABELS_SCHEMA,
    )
    mixed_quality_row = (
        9,
        " ".join([prose(9, 300), *(make_low_quality_text(4 * n) for n in range(60))]),
    )
    docs_df = create_documents_df(
        spark, [*odd_rows(), mixed_quality_row, *training_rows]
    )
    scored_df = with_quality_score(
        docs_df.filter("nvl(doc_id, 0) < 100"), fit_quality_model(docs_df, labels_df)
    )

    result_df = scored_df.select("doc_id", "score", "predicted")
    actual = collect_rows(result_df)
    scores = {doc_id: score for doc_id, score, _ in actual}
    assert len(actual) == len(odd_rows()) + 1
    assert 0 <= scores[1] == scores[2] == scores[3] <= 1
    assert scores[5] == scores[6] > 0.5 and scores[8] > 0.5 > scores[9]
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert get_preserved_columns(scored_df) == set(CONFLICTING_COLUMNS) - {"score"}


def test_duplicate_ids_do_not_dominate_training_sample(spark):
    training_rows = [
        (n, make_low_quality_text(n // 2) if n % 2 else prose(n, 60))
        for n in range(100, 220)
    ]
    labels_df = create_documents_df(
        spark, [(n, 1 - n % 2) for n, _ in training_rows], LABELS_SCHEMA
    )
    docs_df = create_documents_df(
        spark, training_rows + [(n, prose(n, 60)) for n in (100, 102, 104)] * 60
    )
    model = fit_quality_model(docs_df, labels_df, max_labels=60)
    held_out_df = create_documents_df(
        spark, [(0, make_low_quality_text(400)), (1, prose(400, 60))]
    )
    actual = collect_rows(
        with_quality_score(held_out_df, model).select("doc_id", "predicted")
    )
    assert sorted(actual) == [(0, 0), (1, 1)]


def test_empty_training_set_gives_neutral_score_and_positive_prediction(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), create_documents_df(spark, [], LABELS_SCHEMA)
    )
    scored_df = with_quality_score(
        create_documents_df(spark, [(1, "any words")]), model
    )
    assert collect_rows(scored_df.select("score", "predicted")) == [(0.5, 1)]


def test_words_in_same_context_get_similar_vectors(spark):
    texts = [f"feed {animal} daily" for animal in ("cats", "dog")] + [
        "solve equation twice"
    ]
    vectors = fit_word_vectors(
        create_documents_df(spark, enumerate(texts)), dimensions=64
    )
    cats, dog, equation = vectors.pool(pa.array(["cats", "dog", "equation"]))[:, :64]
    assert cats @ dog > cats @ equation + 0.4


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(6)
    features = rng.normal(size=(8000, 2))
    probabilities = sigmoid(4 * features[:, 0] * features[:, 1])
    labels = (rng.random(8000) < probabilities).astype(int)
    network = TwoLayerNetwork.fit_calibrated(features[:4000], labels[:4000])
    assert (
        np.abs(sigmoid(network.logits(features[4000:])) - probabilities[4000:]).mean()
        < 0.05
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(7)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
