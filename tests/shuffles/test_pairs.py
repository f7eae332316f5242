"""Tests that item pairs are counted without shuffling each individual pair."""

import random
from collections import Counter
from itertools import combinations

from starmart.operators.baskets import find_frequent_pairs
from tests.shuffles.support import metered
from tests.support import assert_same_rows, create_df, collect_rows


def test_infrequent_pairs_are_not_shuffled(spark):
    rng = random.Random(1)
    baskets = [sorted(rng.sample(range(600), 80)) for _ in range(40)]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    with metered(spark) as shuffle_metrics:
        frequent_pairs = collect_rows(
            find_frequent_pairs(create_df(spark, "basket int, item int", rows), 3)
        )
    assert_same_rows(
        frequent_pairs, [(*pair, n) for pair, n in pair_counts.items() if n >= 3]
    )
    assert shuffle_metrics.rows < len(pair_counts) / 2
