"""Tests that the language model classifies held-out documents using their full text."""

import zlib

import numpy as np
import pytest

from starmart.llm.language_id import (
    WINDOW_BYTES,
    ByteConvNet,
    document_languages,
    fit_language_model,
    with_language,
)
from starmart.llm.networks import softmax
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    create_documents_df,
    odd_rows,
    prose,
    get_preserved_columns,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    read_table_as_dicts,
)

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 50, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20, start=100)
    ]
    edge_case_rows = [(*row, "aa") for row in odd_rows()] + [
        (9, prose(9, 50, "bb"), None)
    ]
    return fit_language_model(
        create_documents_df(spark, rows + edge_case_rows, LABELLED_DOCS_SCHEMA),
        n_steps=100,
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_as_dicts(sample_dir, "documents")
    }
    actual = collect_rows(document_languages(spark, sample_dir))
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in labels
    ]
    assert_same_rows([row[:2] for row in actual], expected_split)
    assert all(0 < score <= 1 for *_, score in actual)
    assert (
        np.mean(
            [lang == labels[doc_id] for doc_id, held_out, lang, _ in actual if held_out]
        )
        > 0.98
    )


def test_classifies_edge_case_rows_and_mixed_language_text(spark, model):
    mixed_language_row = (9, f"{prose(1, 500, 'bb')} {prose(2, 2000, 'cc')}")
    result_df = with_language(
        create_documents_df(spark, [*odd_rows(), mixed_language_row]), model
    )
    predictions_df = result_df.selectExpr("doc_id", "lang_pred", "score > 0")
    undetermined = [(doc_id, "und", False) for doc_id in (1, 2, 3, 4)]
    identified = [(doc_id, "aa", True) for doc_id in (5, 5, 6, None, 8)]
    assert_same_rows(predictions_df, [*undetermined, *identified, (9, "cc", True)])
    assert get_physical_plan(predictions_df).count("ArrowEvalPython") == 1
    assert get_preserved_columns(result_df) == set(CONFLICTING_COLUMNS) - {
        "lang_pred",
        "score",
    }


def test_duplicate_ids_do_not_dominate_training_sample(spark):
    rows = [(n, prose(n, 50, lang), lang) for n, lang in enumerate([*SYLLABLES] * 10)]
    docs_df = create_documents_df(
        spark, rows + [(0, prose(n, 50), "aa") for n in range(40)], LABELLED_DOCS_SCHEMA
    )
    assert fit_language_model(docs_df, max_documents=30, n_steps=1).languages == list(
        SYLLABLES
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    untrained_model = fit_language_model(
        create_documents_df(spark, [], LABELLED_DOCS_SCHEMA)
    )
    result_df = with_language(
        create_documents_df(spark, [(1, "some words")]), untrained_model
    )
    assert collect_rows(result_df.select("lang_pred", "score")) == [("und", 0.0)]
    assert with_language(create_documents_df(spark, []), model).collect() == []


def test_table_lookups_match_convolution_with_max_pooling():
    network = ByteConvNet(["aa", "bb"], n_filters=3)
    window = np.random.default_rng(0).integers(256, size=WINDOW_BYTES, dtype=np.uint8)
    one_hot = np.eye(256)[window]
    pooled = [
        max(
            np.sum(one_hot[i : i + len(kernel)] * kernel)
            for i in range(65 - len(kernel))
        )
        for bank in network.filters
        for kernel in bank.transpose(2, 0, 1)
    ]
    expected = softmax(pooled @ network.weights + network.bias)
    assert network.probabilities(window[None])[0] == pytest.approx(expected, abs=1e-3)
