"""Compare distributed operators with brute-force results on random data with skew, ties and nulls."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from starmart.operators import joins
from starmart.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from starmart.operators.communities import detect_communities
from starmart.operators.components import find_component_roots
from starmart.operators.frames import run_concurrently
from starmart.operators.joins import (
    prefilter_by_key_hash,
    lookup_join,
    null_safe_anti_join,
)
from starmart.operators.pagerank import pagerank
from starmart.operators.ranking import with_count_rank, with_row_number
from starmart.operators.similar_text import fuzzy_join
from tests.brute_force import edit_distance, compute_pagerank
from tests.support import assert_same_rows, configured, create_df, collect_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
EDGES_SCHEMA = "source int, target int, weight bigint"


@pytest.fixture
def draw():
    return random.Random(11)


def test_joins_match_null_keys(spark):
    left_df = create_df(spark, "a int, b int", [(1, None), (None, 1), (None, None)])
    right_df = create_df(spark, "a int, b int, c int", [(1, None, 5), (None, None, 6)])
    assert_same_rows(lookup_join(left_df, right_df, ["a", "b"]), right_df)
    assert_same_rows(null_safe_anti_join(left_df, right_df, ["a", "b"]), [(None, 1)])


def test_prefilter_applies_only_to_small_batches(spark):
    table_df = create_df(spark, "key int", zip([None, *range(20)]))
    batch_df = create_df(spark, "key int", zip([None, 3, 3, 99]))
    assert_same_rows(
        prefilter_by_key_hash(table_df, batch_df, 4, ["key"]), [(None,), (3,)]
    )
    assert (
        prefilter_by_key_hash(
            table_df, batch_df, joins.MAX_BROADCAST_HASHES + 1, ["key"]
        )
        is table_df
    )


@pytest.mark.parametrize("within", [[], ["group"]])
def test_row_numbers_are_consecutive_across_partitions(spark, draw, within):
    rows = [
        (draw.choice([None, 1, 1, 1, 2]), value)
        for value in draw.sample(range(9999), 500)
    ]
    expected = [
        (group, value, sum(v <= value and (g == group or not within) for g, v in rows))
        for group, value in rows
    ]
    with configured(spark, NO_COALESCE_CONF):
        df = create_df(spark, "group int, value int", rows)
        assert_same_rows(with_row_number(df, ["value"], within=within), expected)


def test_equal_counts_share_a_rank(spark):
    ranked_df = with_count_rank(
        create_df(spark, "n bigint", zip([5, 9, 5, 1, 9, 9])), "n"
    )
    assert_same_rows(ranked_df, [(9, 1)] * 3 + [(5, 4)] * 2 + [(1, 6)])


@pytest.mark.parametrize(("min_baskets", "short_basket"), [(1, 4), (3, 4), (3, 100)])
def test_frequent_pairs_are_exact_for_long_baskets(
    spark, draw, min_baskets, short_basket
):
    baskets = [
        draw.sample(range(40), size) for size in [40, 30, 22, 9, 7, 5, 1] + [3, 4] * 20
    ]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    pairs_df = find_frequent_pairs(
        create_basket_items_df(spark, baskets), min_baskets, short_basket
    )
    assert_same_rows(
        pairs_df, [(*pair, n) for pair, n in counts.items() if n >= min_baskets]
    )


@pytest.mark.parametrize("short_basket", [4, 100])
def test_finds_frequent_itemsets_of_every_size(spark, draw, short_basket):
    baskets = [draw.sample(range(11), size) for size in [11, 9, 6, 6, 1] + [3, 4] * 10]
    baskets += [[1, 3, 5, 7, 9]] * 3
    counts = Counter(
        itemset
        for items in baskets
        for size in range(2, len(items) + 1)
        for itemset in combinations(sorted(items), size)
    )
    expected = [(list(itemset), n) for itemset, n in counts.items() if n >= 4]
    assert max(len(itemset) for itemset, _ in expected) == 5
    assert_same_rows(
        find_frequent_itemsets(create_basket_items_df(spark, baskets), 4, short_basket),
        expected,
    )


def create_basket_items_df(spark, baskets: list[list[int]]):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_df(spark, "basket int, item int", rows)


def test_connected_components_of_chain_star_and_ring_graphs(spark, draw):
    nodes = draw.sample(range(1000), 130)
    chain = nodes[:70]
    star = nodes[70:120]
    ring = nodes[120:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += zip(ring, ring[1:] + ring[:1])
    expected = [
        (n, min(component))
        for component in (chain, star, ring)
        for n in component
        if n != min(component)
    ]
    assert_same_rows(
        find_component_roots(create_df(spark, "a int, b int", edges * 2)), expected
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_pagerank_with_hub_dangling_and_isolated_nodes(
    spark, draw, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "starmart.operators.pagerank.MAX_BROADCAST_SCORES", broadcast_limit
    )
    edges = {
        (draw.randrange(20), draw.randrange(30)): draw.randint(1, 4) for _ in range(60)
    }
    edges |= {(0, target): 1 for target in range(1, 30)}
    edges_df = create_df(
        spark, EDGES_SCHEMA, [(*edge, weight) for edge, weight in edges.items()]
    )
    scores_df = pagerank(
        create_df(spark, "node int", zip(range(31))), edges_df, 5, edges_per_part=4
    )
    assert_same_rows(scores_df, compute_pagerank(range(31), edges, 5).items())


def test_planted_communities_are_recovered(spark):
    cliques = [range(start, start + 6) for start in range(0, 24, 6)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(0, 6, 1), (7, 12, 1), (13, 18, 1)]
    edges += [(b, a, weight) for a, b, weight in edges] + [
        (node, node, 0) for node in range(25)
    ]
    members: dict[int, set[int]] = {}
    edges_df = create_df(spark, EDGES_SCHEMA, edges)
    assert (
        not detect_communities(edges_df, max_levels=1, moves_per_level=1)
        .first()
        .converged
    )
    for node, community, converged in collect_rows(detect_communities(edges_df)):
        assert converged
        members.setdefault(community, set()).add(node)
    assert sorted(members.values(), key=min) == [*map(set, cliques), {24}]


@pytest.mark.parametrize("small_block", [0, 1000])
def test_fuzzy_join_finds_all_matches_within_edit_distance(spark, draw, small_block):
    probes, entries = (
        {
            (draw.randrange(2), "".join(draw.choices("ab🎵", k=size)))
            for size in [*range(9)] * 14
        }
        for _ in range(2)
    )
    expected = [
        (probe_key, probe, entry, edit_distance(probe, entry))
        for (probe_key, probe), (entry_key, entry) in product(probes, entries)
        if probe_key == entry_key and edit_distance(probe, entry) <= 2
    ]
    left_df = create_df(spark, "key int, probe string", probes)
    right_df = create_df(spark, "key int, entry string", entries)
    matches_df = fuzzy_join(
        left_df, "probe", right_df, "entry", ["key"], 2, small_block
    )
    assert_same_rows(matches_df.distinct(), expected)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]
