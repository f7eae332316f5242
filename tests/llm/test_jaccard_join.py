"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.jaccard_join import JaccardJoin
from starmart.llm.minhash import BayesianMinHash, ShingleSets, posterior
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    odd_rows,
    prose,
    get_preserved_columns,
)
from tests.support import assert_same_rows, configured, collect_rows


def make_shingles(text: str | None) -> frozenset:
    words = (text or "").split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(
    texts: dict[int, str | None],
) -> list[tuple[int, int, float]]:
    shingle_sets = {
        doc_id: shingles
        for doc_id, text in sorted(texts.items())
        if (shingles := make_shingles(text))
    }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    scored_pairs = (
        (a, b, n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n))
        for a, b, n in overlaps
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def make_near_duplicates() -> list[str]:
    """Generate texts for near-duplicate detection.

    Includes a large cluster near the similarity threshold, a chain of overlapping texts, texts
    sharing a passage, exact duplicates and short texts.
    """
    rng = random.Random(2)
    base_words = prose(1, 150).split()
    unique_words = [f"w{n}" for n in range(400)]

    def make_variant(variant_id: int) -> str:
        changed_indices = rng.sample(range(150), rng.randint(1, 3))
        return " ".join(
            f"new{variant_id}" if i in changed_indices else word
            for i, word in enumerate(base_words)
        )

    cluster = [make_variant(variant_id) for variant_id in range(90)]
    chain = [" ".join(unique_words[start : start + 100]) for start in range(0, 80, 8)]
    at_threshold = [" ".join(unique_words[300 : 304 + n]) for n in (40, 50, 63)]
    shared_passage = [f"{prose(2, 60)} {prose(seed, 25)}" for seed in range(100, 160)]
    short_texts = ["one two", "one\ntwo ", "two one", "one"]
    texts = (
        cluster + cluster[:3] * 20 + chain + at_threshold + shared_passage + short_texts
    )
    rng.shuffle(texts)
    return texts


def test_classes_and_link_counts_with_tiled_buckets_and_edge_case_rows(spark):
    rows = [*odd_rows(), *enumerate(make_near_duplicates(), start=100)]
    texts = {doc_id: text for doc_id, text in rows if doc_id is not None}
    pairs = brute_force_similar_pairs(texts)
    class_by_doc = {doc_id: doc_id for doc_id in texts}
    for a, b, _ in pairs:
        min_id, max_id = sorted([class_by_doc[a], class_by_doc[b]])
        class_by_doc |= {
            doc_id: min_id
            for doc_id, class_id in class_by_doc.items()
            if class_id == max_id
        }
    n_links = Counter(doc_id for pair in pairs for doc_id in pair[:2])

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        classes = JaccardJoin(block_documents=16).classes(
            create_documents_df(spark, rows)
        )
        actual = collect_rows(classes.select("doc_id", "class_id", "n_links"))
    assert_same_rows(
        actual, [(doc_id, class_by_doc[doc_id], n_links[doc_id]) for doc_id in texts]
    )


def test_pairs_use_one_representative_per_distinct_shingle_set(spark):
    rows = list(enumerate(make_near_duplicates()))
    representatives = {
        make_shingles(text): (doc_id, text) for doc_id, text in reversed(rows)
    }
    expected = brute_force_similar_pairs(dict(representatives.values()))
    assert 0.8 in {jaccard for *_, jaccard in expected}
    assert_same_rows(JaccardJoin().pairs(create_documents_df(spark, rows)), expected)


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    duplicate_id_rows = [(9, prose(20, 30)), (9, prose(21, 30))]
    docs = create_documents_df(spark, odd_rows() + duplicate_id_rows)
    deduplicated = JaccardJoin().keep_one_per_class(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id"), zip([1, 2, 3, 4, 5, 8, 9, None]))
    assert get_preserved_columns(deduplicated) == set(CONFLICTING_COLUMNS)


def test_posterior_matches_beta_distribution():
    # With a uniform prior and five matches out of five, P(similarity < t) is about t^6.
    assert posterior(5, 0.8)[5] == pytest.approx(1 - 0.8**6, abs=0.005)
    assert posterior(5, 0.8)[0] == pytest.approx(0.2**6, rel=0.01)


def test_pruning_drops_dissimilar_pairs_and_keeps_those_at_the_threshold():
    def count_retained_pairs(n_shingles: int) -> int:
        texts = [
            " ".join(f"w{pair}x{n}" for n in range(size + 4))
            for pair in range(300)
            for size in (100, n_shingles)
        ]
        minhash = BayesianMinHash(0.8, 1e-7)
        bands = minhash.bands(minhash.signatures(ShingleSets.of(pa.array(texts), 5)))
        left = np.arange(0, 600, 2)
        return len(minhash.prune(bands, left, left + 1, np.zeros(300))[0])

    assert (count_retained_pairs(45), count_retained_pairs(80)) == (0, 300)
