"""Tests that node moves in community detection limit shuffling and handle high-degree nodes."""

from itertools import permutations

from starmart.operators.communities import detect_communities
from tests.shuffles.support import make_catalogue, metered
from tests.support import assert_same_rows, create_df, collect_rows

EDGES_SCHEMA = "source int, target int, weight int"


def make_clique_edges(size: int) -> list[tuple]:
    cliques = (range(size), range(size, 2 * size))
    edges = [(a, b, 1) for clique in cliques for a, b in permutations(clique, 2)]
    return (
        edges
        + [(0, size, 1), (size, 0, 1)]
        + [(node, node, 0) for node in range(2 * size)]
    )


def test_node_moves_do_not_shuffle_edges(spark):
    edges = make_clique_edges(60)
    edges_df = create_df(spark, EDGES_SCHEMA, edges)
    with metered(spark) as shuffle_metrics:
        assignments = collect_rows(
            detect_communities(edges_df, max_levels=1, moves_per_level=2, min_gain=0)
        )
    assert len(assignments) == 120
    assert shuffle_metrics.rows < 5 * len(edges)


def test_splitting_high_degree_nodes_does_not_change_communities(spark):
    edges_df = create_df(spark, EDGES_SCHEMA, make_clique_edges(6))
    split_df, unsplit_df = (
        detect_communities(edges_df, 1, 1, edges_per_block=size) for size in (6, 1000)
    )
    assert_same_rows(split_df, unsplit_df)
