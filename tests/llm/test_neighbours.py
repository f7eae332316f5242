"""Tests for the recall and scores of projection forest search, compared with brute force."""

import math

import numpy as np
import pytest

from starmart.llm.neighbours import build_index, nearest_embeddings, search
from starmart.llm.projection_forest import Forest
from tests.llm.support import create_documents_df
from tests.support import assert_same_rows, collect_rows, read_table_as_dicts

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    def get_top_k(query_id: int) -> list[tuple[float, int]]:
        candidate_ids = (
            n
            for n in vectors
            if n != query_id and len(vectors[n]) == len(vectors[query_id])
        )
        return sorted(
            (-math.sumprod(vectors[n], vectors[query_id]), n) for n in candidate_ids
        )[:k]

    return [
        (q, rank, n, -score)
        for q in query_ids
        for rank, (score, n) in enumerate(get_top_k(q), 1)
    ]


def validate_and_compute_recall(
    actual: list[tuple], vectors: dict[int, list[float]]
) -> float:
    """Validate the scores and ranks, then return recall against brute-force search."""
    expected = brute_force_neighbours(vectors, [n for n in vectors if n % 20 == 0], 20)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            math.sumprod(vectors[query_id], vectors[neighbour_id]), abs=1e-12
        )
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_as_dicts(large_dir, "embeddings")
    }
    assert (
        validate_and_compute_recall(
            collect_rows(nearest_embeddings(spark, large_dir)), vectors
        )
        >= 0.9
    )


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(3000, 16)) * rng.lognormal(0, 0.5, (3000, 1))
    matrix[::3] = matrix[0] * 3
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_documents_df(spark, vectors.items(), VECTORS_SCHEMA)
    index_df = build_index(vectors_df, shard_vectors=1000)
    assert collect_rows(index_df.selectExpr("count(*)", "sum(n_vectors)")) == [
        (3, 3000)
    ]
    actual = collect_rows(
        search(index_df, vectors_df.filter("vec_id % 20 = 0"), block_queries=30)
    )
    assert validate_and_compute_recall(actual, vectors) >= 0.9
    assert [n for query_id, _, n, _ in sorted(actual) if query_id == 0] == list(
        range(3, 63, 3)
    )


@pytest.mark.parametrize(
    "schema", [VECTORS_SCHEMA, "vec_id long, embedding array<float>"]
)
def test_handles_invalid_rows_duplicates_ties_and_empty_index(spark, schema):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [0.5, 2.0],
        3: [0.5, 2.0],
        4: [-1.0, 1.0],
        5: [1.0, 1.0, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    edge_case_rows = [
        (None, [1.0, 1.0]),
        (2, valid_vectors[2]),
        (4, [9.0, 9.0]),
        *enumerate(invalid_vectors, start=6),
    ]
    vectors_df = create_documents_df(
        spark, [*valid_vectors.items(), *edge_case_rows], schema
    )
    assert_same_rows(
        search(build_index(vectors_df), vectors_df),
        brute_force_neighbours(valid_vectors, list(valid_vectors), 20),
    )
    assert (
        search(
            build_index(create_documents_df(spark, [], VECTORS_SCHEMA)), vectors_df
        ).collect()
        == []
    )


def test_calibrated_search_budget_is_smaller_for_clustered_data():
    def calibrate_budget(vectors: np.ndarray) -> int:
        forest = Forest.grow(np.arange(len(vectors)), vectors, n_trees=24, leaf_size=32)
        forest.calibrate(k=20, recall=0.95)
        assert forest.recall >= 0.95
        return forest.budget

    noise = np.random.default_rng(5).normal(size=(8000, 32))
    assert 4 * calibrate_budget(
        np.repeat(noise[:200], 40, axis=0) + noise / 5
    ) < calibrate_budget(noise)
