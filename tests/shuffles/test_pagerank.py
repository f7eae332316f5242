"""Tests for PageRank when the number of scores exceeds the broadcast limit."""

from starmart.operators import pagerank
from tests.brute_force import compute_pagerank
from tests.shuffles.support import metered
from tests.support import assert_same_rows, create_df, collect_rows


def test_iterations_do_not_shuffle_edges_of_high_degree_nodes(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "MAX_BROADCAST_SCORES", 20)
    edges = {(a, b): 1 + b % 3 for a in range(280, 300) for b in range(300) if a != b}
    edges |= {(a, a + 270): 1 for a in range(20)}
    nodes_df = create_df(spark, "node int", zip(range(300)))
    edges_df = create_df(
        spark, "source int, target int, weight int", [(*e, w) for e, w in edges.items()]
    )
    shuffle_row_counts = []
    for iterations in (1, 3):
        with metered(spark) as shuffle_metrics:
            scores = collect_rows(pagerank.pagerank(nodes_df, edges_df, iterations))
        assert_same_rows(
            scores, compute_pagerank(range(300), edges, iterations).items()
        )
        shuffle_row_counts.append(shuffle_metrics.rows)
    assert (shuffle_row_counts[1] - shuffle_row_counts[0]) / 2 < 400
