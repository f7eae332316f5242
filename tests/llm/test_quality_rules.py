"""Tests for exact text statistics and the label model's unsupervised rule accuracy estimates."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm.quality_rules import (
    RULES,
    LabelModel,
    filter_by_rules,
    rule_verdicts,
    with_statistics,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_low_quality_text,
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

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(8)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r\n",
        "\t\x0b\x0c",
        "é😀",
        "<#>",
        "\xa0\x1c",
        "A ",
    ]
    random_texts = (
        "".join(rng.choices(fragments[: 2 + n % 11], k=n % 50)) for n in range(2000)
    )
    rows = [*odd_rows(), *enumerate(random_texts, start=100)]
    counts_df = with_statistics(create_documents_df(spark, rows)).select(
        "doc_id", *BASE_COUNT_COLUMNS
    )
    assert_same_rows(
        counts_df, [(doc_id, *compute_reference_counts(text)) for doc_id, text in rows]
    )


def test_verdicts_match_unseen_labels_on_sample_corpus(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_as_dicts(sample_dir, "documents")
    }
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_as_dicts(sample_dir, "labels")
    }
    actual = rule_verdicts(spark, sample_dir).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        [(n, *compute_reference_counts(t)) for n, t in texts.items()],
    )
    for row in actual:
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (row.posterior >= 0.5 and not row.base_failed)
    eval_rows = [row for row in actual if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.99


def test_label_model_recovers_simulated_rule_accuracies():
    rng = np.random.default_rng(9)
    sensitivity = [0.98, 0.9, 0.8, 0.95, 0.5]
    specificity = [0.9, 0.6, 0.85, 0.75, 0.5]
    is_good = rng.random((30_000, 1)) < 0.6
    is_correct = rng.random((30_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((30_000, 5)) < 0.8)
    model = LabelModel.estimate(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.6, abs=0.03)
    assert model.right_on_good == pytest.approx(sensitivity, abs=0.04)
    assert model.right_on_bad == pytest.approx(specificity, abs=0.06)


@pytest.mark.parametrize("n_junk", [0, 40])
def test_keeps_clean_documents_even_if_one_rule_fails(spark, n_junk):
    unpunctuated_row = (9, prose(9, 80).replace(".", ""))
    clean_rows = [
        (n, prose(n, n - 80, ["aa", "bb", "cc"][n % 3])) for n in range(100, 300)
    ]
    low_quality_rows = [(n, make_low_quality_text(n)) for n in range(300, 300 + n_junk)]
    docs_df = create_documents_df(
        spark, [*odd_rows(), unpunctuated_row, *clean_rows, *low_quality_rows]
    )
    filtered_df = filter_by_rules(docs_df)
    assert_same_rows(
        filtered_df.select("doc_id"), zip([5, 5, 6, None, 8, 9, *dict(clean_rows)])
    )
    assert filtered_df.columns == docs_df.columns and get_preserved_columns(
        filtered_df
    ) == set(CONFLICTING_COLUMNS)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert get_physical_plan(filtered_df).count("run(") == 1


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(filter_by_rules(create_documents_df(spark, []))) == []
