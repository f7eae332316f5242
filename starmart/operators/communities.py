"""Modularity-based community detection using a parallel variant of the Louvain method.

Nodes move to the neighbouring community with the highest modularity gain, communities are
contracted into nodes, and the two steps repeat (Blondel et al., "Fast unfolding of communities in
large networks", 2008). A final refinement phase on the original graph corrects early assignments.

Nodes are indexed in name order. At each level, edges are shuffled once into blocks by source and
cached. Each iteration then shuffles only the neighbours' community assignments to those blocks.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import arg_max
from starmart.operators.frames import cached
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import with_row_number
from starmart.storage.scratch import materialize

# If all nodes moved at once, neighbours would keep swapping communities.
_MOVABLE_NODE_PERCENT = 70
_MOVES_SCHEMA = "node bigint, degree double, community bigint, advantage double"


@dataclass(frozen=True)
class _Graph:
    """Indexed ``nodes`` with self-loop weights, and undirected ``links`` stored once each."""

    nodes: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class _EdgeBlocks:
    """A graph's ``edges``, partitioned into blocks by source.

    ``reaches`` is the routing table from each node to the blocks that reference it. ``hub_edges``
    holds the edges of nodes that have too many for one block.
    """

    count: int
    edges: DataFrame
    reaches: DataFrame
    hub_edges: DataFrame | None


def detect_communities(
    edges: DataFrame,
    max_levels: int = 20,
    moves_per_level: int = 20,
    min_gain: float = 0.03,
    edges_per_block: int = 1_000_000,
) -> DataFrame:
    """Assign each ``node`` to a ``community``, labelled with the name of one of its nodes.

    ``edges`` must have ``source``, ``target`` and ``weight``, list each edge in both directions,
    and include a self-loop for every node (weight 0 if it would otherwise have none). Local moving
    stops when the total potential modularity gain is below ``min_gain``, and contraction stops at
    the first level that gains less than that. ``converged`` is false if ``max_levels`` or
    ``moves_per_level`` was reached first.

    A task holds about ``edges_per_block`` edges at a time; this does not affect the result.
    """
    self_loops = edges.filter(F.col("source") == F.col("target"))
    names = with_row_number(
        self_loops.select(F.col("source").alias("name")).distinct(), ["name"], "node"
    )
    undirected_edges = edges.filter(F.col("source") <= F.col("target"))
    graph = base_graph = _contract_graph(
        undirected_edges, names.select("name", "node"), names
    )
    total_weight = graph.nodes.agg(F.sum("degree")).first()[0]
    assignments = _init_singleton_communities(graph)
    if not total_weight:
        return _restore_node_names(assignments, names, converged=True)

    modularity = _modularity(graph, total_weight)
    convergence_flags = []

    def run_local_moves(
        blocks: _EdgeBlocks, assignments: DataFrame, seed: int
    ) -> DataFrame:
        for iteration in range(moves_per_level):
            assignments, potential_gain = _move_nodes(
                blocks, assignments, total_weight, seed, iteration
            )
            if potential_gain < min_gain:
                break
        convergence_flags.append(potential_gain < min_gain)
        return assignments.select("node", "community")

    with _partition_into_blocks(base_graph, edges_per_block) as base_blocks:
        for level in range(max_levels):
            blocks_context = (
                _partition_into_blocks(graph, edges_per_block)
                if level
                else nullcontext(base_blocks)
            )
            with blocks_context as blocks:
                level_assignments = run_local_moves(
                    blocks, _init_singleton_communities(graph), level
                )
            links = graph.links.union(graph.nodes.select("node", "node", "loop"))
            graph = _contract_graph(
                links, level_assignments, graph.nodes.select("name", "node")
            )
            gain = _modularity(graph, total_weight) - modularity
            if gain > 0:
                modularity += gain
                assignments = lookup_join(
                    assignments,
                    level_assignments.toDF("community", "to"),
                    ["community"],
                ).select("node", "degree", F.col("to").alias("community"))
            if gain < min_gain:
                break
        refined = run_local_moves(base_blocks, materialize(assignments), max_levels)
    return _restore_node_names(
        refined, names, converged=all(convergence_flags) and gain < min_gain
    )


def _restore_node_names(
    assignments: DataFrame, names: DataFrame, converged: bool
) -> DataFrame:
    community_labels = names.select(
        F.col("node").alias("community"), F.col("name").alias("leader")
    )
    labelled = lookup_join(
        assignments.join(names, "node"), community_labels, ["community"]
    )
    return labelled.select("name", "leader", F.lit(converged)).toDF(
        "node", "community", "converged"
    )


def _init_singleton_communities(graph: _Graph) -> DataFrame:
    return graph.nodes.select("node", "degree", F.col("node").alias("community"))


def _modularity(graph: _Graph, total_weight: float) -> float:
    """Compute the graph's modularity, treating each node as its own community."""
    contribution = F.col("loop") / total_weight - (F.col("degree") / total_weight) ** 2
    return graph.nodes.agg(F.sum(contribution)).first()[0]


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    both_directions = "stack(2, source, target, target, source) AS (source, target)"
    return links.selectExpr(both_directions, "weight")


def _contract_graph(
    edges: DataFrame, node_groups: DataFrame, names: DataFrame
) -> _Graph:
    """Contract each group in ``node_groups`` into a node. ``edges`` must list each edge once."""
    is_loop = F.col("source") == F.col("target")
    edges = edges.withColumn("directions", F.when(is_loop, 1).otherwise(2))
    for endpoint in ("source", "target"):
        edges = lookup_join(edges, node_groups.toDF(endpoint, "group"), [endpoint])
        edges = edges.drop(endpoint).withColumnRenamed("group", endpoint)
    weight = F.col("weight").cast("double") * F.when(
        is_loop, F.col("directions")
    ).otherwise(1)
    merged_edges = materialize(
        edges.select(
            F.least("source", "target"), F.greatest("source", "target"), weight
        )
        .toDF("source", "target", "weight")
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
        .sortWithinPartitions("source", "target")
    )
    links = merged_edges.filter(~is_loop)
    nodes = (
        _symmetrize_edges(links)
        .union(merged_edges.filter(is_loop))
        .groupBy(F.col("source").alias("node"))
        .agg(
            F.sum("weight").alias("degree"),
            F.sum(F.when(is_loop, F.col("weight"))).alias("loop"),
            F.count("*").alias("n_edges"),
        )
    )
    return _Graph(materialize(nodes.join(names, "node")), links)


@contextmanager
def _partition_into_blocks(
    graph: _Graph, edges_per_block: int
) -> Iterator[_EdgeBlocks]:
    """Partition and cache edges for reuse. Each self-loop row stores its node's degree and name."""
    n_edges, max_node_edges = graph.nodes.agg(
        F.sum("n_edges"), F.max("n_edges")
    ).first()
    parallelism = graph.nodes.sparkSession.sparkContext.defaultParallelism
    n_full_blocks = n_edges / edges_per_block
    # To keep all cores busy, blocks may be as small as a twentieth of the target size.
    n_blocks = math.ceil(max(n_full_blocks, min(parallelism, 20 * n_full_blocks)))

    self_loops = graph.nodes.selectExpr(
        "node source", "node target", "0D weight", "degree", "name"
    )
    edges = _symmetrize_edges(graph.links).unionByName(
        self_loops, allowMissingColumns=True
    )
    hub_edges = None
    if max_node_edges > edges_per_block:
        hubs = graph.nodes.filter(F.col("n_edges") > edges_per_block).selectExpr(
            "node AS source"
        )
        hub_edges = edges.join(F.broadcast(hubs), "source", "left_semi")
        edges = edges.join(F.broadcast(hubs), "source", "left_anti")
    # Consecutive block ids would hash unevenly into as many partitions, so use twice as many.
    edges = edges.withColumn("block", F.col("source") % n_blocks).repartition(
        2 * n_blocks, "block"
    )
    with cached(edges.sortWithinPartitions("block")) as partitioned_edges:
        routing_table = (
            partitioned_edges.select("block", "target")
            .distinct()
            .repartition(n_blocks, "target")
            .sortWithinPartitions("target")
        )
        with cached(routing_table):
            yield _EdgeBlocks(n_blocks, partitioned_edges, routing_table, hub_edges)


def _move_nodes(
    blocks: _EdgeBlocks, assignments: DataFrame, total_weight: float, *seeds: int
) -> tuple[DataFrame, float]:
    """Move each node in a random sample to the community with the highest modularity gain.

    Return the new assignments and the potential gain: the sum of every node's best move, each
    evaluated independently.
    """
    volumes = assignments.groupBy("community").agg(F.sum("degree").alias("volume"))
    targets = lookup_join(assignments, volumes, ["community"]).select(
        F.col("node").alias("target"), "community", "volume"
    )
    is_sampled = (
        F.pmod(F.xxhash64("name", *map(F.lit, seeds)), 100) < _MOVABLE_NODE_PERCENT
    )
    moves = _compute_block_moves(blocks, targets, is_sampled, total_weight)
    if blocks.hub_edges is not None:
        moves = moves.unionByName(
            _compute_hub_moves(blocks.hub_edges, targets, is_sampled, total_weight)
        )
    updated = materialize(moves)
    return (
        updated.drop("advantage"),
        2 * updated.agg(F.sum("advantage")).first()[0] / total_weight,
    )


def _compute_block_moves(
    blocks: _EdgeBlocks, targets: DataFrame, is_sampled: Column, total_weight: float
) -> DataFrame:
    """Compute moves for nodes whose edges fit in one block. Only ``targets`` is shuffled."""

    def choose_communities(edges: pa.Table, neighbours: pa.Table) -> pa.Table:
        aggregations = [("weight", "sum"), ("degree", "max"), ("is_drawn", "any")]
        candidates = (
            edges.drop_columns("block")
            .join(
                neighbours.drop_columns("to_block"),
                "target",
                "neighbour",
                use_threads=False,
            )
            .group_by(["source", "community", "volume"], use_threads=False)
            .aggregate(aggregations)
            .sort_by([("source", "ascending"), ("community", "ascending")])
        )
        source, community, volume, weight, own_degree, sampled = (
            candidates[name].to_numpy()
            for name in ("source", "community", "volume", *map("_".join, aggregations))
        )
        nodes, offsets, node_index = np.unique(
            source, return_index=True, return_inverse=True
        )
        is_current = ~np.isnan(own_degree)
        degree = own_degree[is_current]
        score = (
            weight
            - degree[node_index] * (volume - np.nan_to_num(own_degree)) / total_weight
        )
        max_score = np.maximum.reduceat(score, offsets)
        max_indices = np.flatnonzero(score == max_score[node_index])
        best_community = community[max_indices[np.searchsorted(max_indices, offsets)]]
        gain = max_score - score[is_current]
        new_community = np.where(
            sampled[is_current] & (gain > 0), best_community, community[is_current]
        )
        return pa.table(
            dict(node=nodes, degree=degree, community=new_community, advantage=gain)
        )

    edges = blocks.edges.withColumn(
        "is_drawn", F.col("name").isNotNull() & is_sampled
    ).drop("name")
    neighbours = blocks.reaches.join(
        targets.repartition(blocks.count, "target"), "target"
    ).select(
        F.col("block").alias("to_block"),
        F.col("target").alias("neighbour"),
        "community",
        "volume",
    )
    neighbours_by_block = neighbours.repartition(2 * blocks.count, "to_block").groupBy(
        "to_block"
    )
    return (
        edges.groupBy("block")
        .cogroup(neighbours_by_block)
        .applyInArrow(choose_communities, _MOVES_SCHEMA)
    )


def _compute_hub_moves(
    edges: DataFrame, targets: DataFrame, is_sampled: Column, total_weight: float
) -> DataFrame:
    """Compute moves for nodes with too many edges for one task, using a two-stage aggregation."""
    others_volume = F.col("volume") - F.coalesce("own_degree", F.lit(0))
    score = F.col("weight") - F.col("degree") * others_volume / total_weight
    is_current = F.col("own_degree").isNotNull()
    gain = F.max(score) - F.max(F.when(is_current, score))
    new_community = F.when(
        is_sampled & (gain > 0), arg_max(F.col("community"), score)
    ).otherwise(F.max(F.when(is_current, F.col("community"))))
    hubs = edges.dropna(subset="degree").select("source", "degree", "name")
    return (
        lookup_join(edges, targets, ["target"])
        .groupBy("source", "community", "volume")
        .agg(F.sum("weight").alias("weight"), F.max("degree").alias("own_degree"))
        .join(F.broadcast(hubs), "source")
        .groupBy("source", "degree", "name")
        .agg(new_community.alias("community"), gain.alias("advantage"))
        .select(F.col("source").alias("node"), "degree", "community", "advantage")
    )
