"""Tests that best-fit packing places each token once and picks the cheapest capacity that fits."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, strategies

from starmart.llm.packing import (
    DEFAULT_COSTS,
    pack_best_fit,
    pack_documents,
    pack_lengths,
)
from tests.llm.support import create_documents_df, odd_rows, public_encoder, vocabulary
from tests.support import assert_same_rows, collect_rows

COSTS = {10: 14.0, 20: 22.0, 40: 50.0}
LENGTHS_SCHEMA = "doc_id long, tokens long"


def create_lengths_df(spark, rows):
    return (
        create_documents_df(spark, rows, LENGTHS_SCHEMA)
        .drop("n_tokens")
        .withColumnRenamed("tokens", "n_tokens")
    )


def validate_and_count_packed_tokens(
    pieces: list[tuple], costs: dict[int, float]
) -> Counter:
    """Count tokens per document, asserting each sequence has no gaps and the cheapest capacity."""
    sequences = defaultdict(list)
    token_counts = Counter()
    for doc_id, _, n_tokens, sequence_id, position, capacity in pieces:
        sequences[sequence_id].append((position, n_tokens, capacity))
        token_counts[doc_id] += n_tokens
    for placements in sequences.values():
        positions, sizes, capacities = zip(*sorted(placements))
        assert list(positions) == [sum(sizes[:n]) for n in range(len(sizes))]
        assert set(capacities) == {
            min((n for n in costs if n >= sum(sizes)), key=costs.get)
        }
    return token_counts


def test_selects_capacity_by_cost_and_shrinks_last_sequence():
    # 33 needs capacity 40, 14 opens capacity 20 (cheapest per token), and 9 fits in neither.
    assert pack_best_fit([33, 14, 9, 6, 6], COSTS) == [
        (0, 0, 40),
        (1, 0, 20),
        (2, 0, 10),
        (1, 14, 20),
        (0, 33, 40),
    ]


@given(strategies.lists(strategies.integers(1, 40), max_size=40))
def test_placements_match_brute_force_best_fit(sizes):
    free_space, expected = [], []
    for i, size in enumerate(sizes):
        if not any(space >= size for space in free_space):
            capacities, remaining_tokens = [n for n in COSTS if n >= size], sum(
                sizes[i:]
            )
            free_space.append(
                min(capacities, key=lambda n: COSTS[n] / min(n, remaining_tokens))
            )
        expected.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[expected[-1]] -= size
    assert [
        sequence_id for sequence_id, _, _ in pack_best_fit(sizes, COSTS)
    ] == expected


def test_sharded_packing_is_complete_efficient_and_order_independent(spark):
    rng = random.Random(1)
    rows = [(doc_id, 1 + int(rng.lognormvariate(6.3, 1.2))) for doc_id in range(3000)]
    pieces = collect_rows(
        pack_lengths(create_lengths_df(spark, rows), shard_pieces=500)
    )
    assert validate_and_count_packed_tokens(pieces, DEFAULT_COSTS) == dict(rows)
    expected_offsets = {
        (doc_id, start)
        for doc_id, n_tokens in rows
        for start in range(0, n_tokens, 8192)
    }
    assert {piece[:2] for piece in pieces} == expected_offsets
    capacities = {piece[3]: piece[5] for piece in pieces}
    assert sum(dict(rows).values()) > 0.99 * sum(capacities.values())
    assert_same_rows(
        pack_lengths(create_lengths_df(spark, rows[::-1]), shard_pieces=500), pieces
    )


def test_null_and_duplicate_ids_are_packed_without_shard_skew(spark):
    rows = [(7, 5)] * 300 + [(None, 5)] * 300 + [(1, None), (2, 0)]
    pieces = collect_rows(
        pack_lengths(create_lengths_df(spark, rows), COSTS, shard_pieces=50)
    )
    assert validate_and_count_packed_tokens(pieces, COSTS) == {7: 1500, None: 1500}
    assert max(Counter(piece[3] >> 32 for piece in pieces).values()) < 100


def test_handles_edge_case_documents_and_empty_inputs(spark):
    expected = Counter()
    for doc_id, text in odd_rows():
        expected[doc_id] += len(public_encoder().encode_ordinary(text or "")) + 1
    pieces = collect_rows(
        pack_documents(create_documents_df(spark, odd_rows()), vocabulary())
    )
    assert validate_and_count_packed_tokens(pieces, DEFAULT_COSTS) == expected
    assert pack_documents(create_documents_df(spark, []), vocabulary()).collect() == []
    with pytest.raises(ValueError, match="permitted length"):
        pack_lengths(create_lengths_df(spark, []), {})
