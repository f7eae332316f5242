"""Plain Python reference implementations used to verify the distributed algorithms."""

from collections import Counter
from collections.abc import Collection, Hashable, Mapping

Edges = Mapping[tuple[Hashable, Hashable], int]


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous[column] + (left_char != right_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]


def compute_pagerank(nodes: Collection, edges: Edges, iterations: int) -> dict:
    """Compute weighted PageRank with damping 0.85, distributing dangling node scores uniformly."""
    out_weights: Counter = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def modularity(edges: Edges, communities: Mapping) -> float:
    """Return the modularity of a community assignment on a weighted, undirected graph."""
    total_weight = sum(edges.values())
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if communities[a] == communities[b]
    )
    volumes: Counter = Counter()
    for edge, weight in edges.items():
        for node in edge:
            volumes[communities[node]] += weight
    return internal_weight / total_weight - sum(
        (v / (2 * total_weight)) ** 2 for v in volumes.values()
    )


def pairwise_auc(positives: Collection[float], negatives: Collection[float]) -> float:
    """Return ROC AUC: the fraction of pairs where the positive scores higher. Ties count half."""
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
