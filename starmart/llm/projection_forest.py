"""A random-projection forest for maximum inner product search over one shard of vectors.

An extra dimension gives all vectors the same norm, so that the largest inner product corresponds
to the smallest distance (Bachrach et al., RecSys 2014). Each level of a tree has a random
direction, along which each of its nodes is split at the median.
"""

import heapq
import io
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import islice
from typing import Self

import numpy as np

from starmart.llm.blocks import sizes_to_offsets, concat_ranges

_PROBES = 64
# Fetch and score candidates in batches that fit in the CPU cache.
_SCORING_BATCH_SIZE = 512


@dataclass
class Forest:
    """An index of deduplicated vectors (``points``), each with its ``ids`` in ascending order.

    ``directions`` is indexed by tree and level, ``thresholds`` by tree and node, and ``leaves``
    has a row of point indices for each leaf of each tree. Node 1 is the root, and node n has
    children 2n and 2n + 1. A search visits ``budget`` leaves, and ``recall`` is the recall
    measured on probe queries with that budget.
    """

    points: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    directions: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    budget: int = 1
    recall: float = 0.0

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, n_trees: int, leaf_size: int
    ) -> Self:
        """Build an index of all vectors, with at most ``leaf_size`` points per leaf."""
        points, point_indices, n_ids = np.unique(
            vectors, return_inverse=True, return_counts=True, axis=0
        )
        augmented = _project_to_unit_sphere(points)
        depth = ((len(points) - 1) // leaf_size).bit_length()
        rng = np.random.default_rng(0)
        directions = np.array(
            [_sample_directions(rng, depth, augmented.shape[1]) for _ in range(n_trees)]
        )
        thresholds, leaves = zip(
            *(_build_tree(tree @ augmented.T) for tree in directions)
        )
        sorted_ids = ids[np.lexsort((ids, point_indices))]
        # Queries are zero in the extra dimension, so it can be dropped from the directions.
        splits = directions[..., :-1], np.array(thresholds)
        leaves = np.vstack(leaves).astype(np.min_scalar_type(len(points)))
        return cls(
            _downcast_if_lossless(points),
            sorted_ids,
            sizes_to_offsets(n_ids),
            *splits,
            leaves
        )

    def calibrate(self, k: int, recall: float) -> None:
        """Set the smallest budget that reaches the target ``recall`` at ``k`` on sampled points.

        Ground-truth neighbours are computed by brute force, so hard datasets get a large budget
        and clustered ones a small budget.
        """
        k = min(k, len(self.points) - 1)
        if not k:
            self.recall = 1.0
            return
        probes = np.random.default_rng(0).permutation(len(self.points))[:_PROBES]
        rows = np.arange(len(probes))[:, None]
        scaled = self.points / np.float64(np.abs(self.points).max())
        scores = scaled[probes] @ scaled.T
        scores[rows, probes[:, None]] = -np.inf
        true_neighbours = np.argpartition(-scores, k - 1)[:, :k]
        seen = np.zeros(scores.shape, bool)
        search_steps = zip(*(self._leaf_order(self.points[probe]) for probe in probes))
        for n_visited, leaf_indices in enumerate(search_steps, start=1):
            seen[rows, self.leaves[list(leaf_indices)]] = True
            self.budget, self.recall = n_visited, float(
                seen[rows, true_neighbours].mean()
            )
            if self.recall >= recall:
                return

    def search(
        self, query: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids in the visited leaves and their exact scores.

        ``exclude_id`` is never returned. Ties are broken by ascending id.
        """
        seen = np.zeros(len(self.points), bool)
        leaf_order = self._leaf_order(query)
        while np.count_nonzero(seen) < min(k + 1, len(seen)):
            seen[self.leaves[list(islice(leaf_order, self.budget))]] = True
        candidates = np.flatnonzero(seen)
        scores = np.empty(len(candidates))
        for start in range(0, len(candidates), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            vectors = self.points.take(candidates[batch], axis=0).astype(
                np.float64, copy=False
            )
            scores[batch] = np.einsum("ij,j->i", vectors, query)
        if len(scores) > k:
            top_mask = ~(scores < np.partition(scores, -k - 1)[-k - 1])
            candidates = candidates[top_mask]
            scores = scores[top_mask]
        starts = self.id_offsets[candidates]
        n_ids = np.minimum(self.id_offsets[candidates + 1] - starts, k + 1)
        ids = self.ids[concat_ranges(starts, n_ids)]
        scores = np.repeat(scores, n_ids)
        top_indices = np.lexsort((ids, -scores))
        top_indices = top_indices[ids[top_indices] != exclude_id][:k]
        return ids[top_indices], scores[top_indices]

    def to_bytes(self) -> bytes:
        """Serialize the forest in NumPy's ``npz`` format."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a forest written by ``to_bytes``."""
        return cls(
            **{name: array[()] for name, array in np.load(io.BytesIO(data)).items()}
        )

    @cached_property
    def _threshold_lists(self) -> list[list[float]]:
        return self.thresholds.tolist()

    def _leaf_order(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaf indices nearest first, using one priority queue shared by all trees.

        A branch's priority is the sum of squared margins at splits where the query falls on the
        other side.
        """
        query = query / np.abs(query).max()
        projections = (self.directions @ (query / np.linalg.norm(query))).tolist()
        n_leaves = self.thresholds.shape[1]
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            thresholds = self._threshold_lists[tree]
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - thresholds[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node


def _downcast_if_lossless(points: np.ndarray) -> np.ndarray:
    """Cast the points to float32 if the conversion is lossless."""
    with np.errstate(over="ignore"):
        points_f32 = points.astype(np.float32)
    return points_f32 if np.array_equal(points_f32, points) else points


def _project_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    points = points / np.abs(points).max()
    sq_norms = np.einsum("ij,ij->i", points, points)
    return np.column_stack([points, np.sqrt(sq_norms.max() - sq_norms)]) / np.sqrt(
        sq_norms.max()
    )


def _sample_directions(rng: np.random.Generator, depth: int, n_dims: int) -> np.ndarray:
    """Sample random unit vectors that are orthogonal within each block of ``n_dims``."""
    directions = rng.normal(size=(depth, n_dims))
    for start in range(0, depth, n_dims):
        directions[start : start + n_dims] = np.linalg.qr(
            directions[start : start + n_dims].T
        ).Q.T
    return directions


def _build_tree(projections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one tree's thresholds and leaves, duplicating a few points to pad the leaves."""
    depth, n_points = projections.shape
    nodes = np.arange(-(-n_points >> depth) << depth, dtype=np.int32)[None] % n_points
    thresholds = [np.zeros(1)]
    for level in projections:
        half = nodes.shape[1] // 2
        nodes = np.take_along_axis(nodes, level[nodes].argpartition(half), axis=1)
        thresholds.append(
            (level[nodes[:, :half]].max(axis=1) + level[nodes[:, half]]) / 2
        )
        nodes = nodes.reshape(-1, half)
    return np.concatenate(thresholds), nodes
