"""Weighted PageRank by power iteration.

Dangling nodes (nodes without outgoing edges) distribute their score evenly across all nodes. Their
total score is tracked by a virtual node, the dangling pool. Each iteration is then one join and
one aggregation, with no separate pass to compute that total.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_or_zero
from starmart.operators.frames import cached
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import with_row_number
from starmart.storage.scratch import materialize

# Each score row is two numbers, so the broadcast is at most a few dozen megabytes.
MAX_BROADCAST_SCORES = 1_000_000

_ITERATIONS_PER_WRITE = 5
_DANGLING_POOL_ID = -1


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_part: int = 10_000,
) -> DataFrame:
    """Compute the ``score`` of each ``node`` from (``source``, ``target``, ``weight``) edges.

    A node distributes its score across its edges in proportion to their weights. Edges are shuffled
    once and cached, so only the scores move between iterations. Edges from the nodes with the
    highest out-degree are partitioned by target and joined to broadcast scores, which avoids a
    per-iteration shuffle. The remaining edges are partitioned by source, with high-degree nodes
    salted into buckets of about ``edges_per_part`` edges.
    """
    out_edge_stats = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("all_weight"), F.count("*").alias("n_edges")
    )
    degree_order = [F.desc("n_edges"), "node"]
    n_salt_buckets = F.ceil(F.col("n_edges") / edges_per_part)
    node_index = with_row_number(
        nodes.join(out_edge_stats, "node", "left"), degree_order, "number"
    )
    node_index = node_index.withColumn("n_parts", n_salt_buckets)
    n_nodes, n_dangling = node_index.agg(
        F.count("*"), F.count_if(F.isnull("n_parts"))
    ).first()
    if not n_nodes:
        return node_index.select("node", F.lit(0.0).alias("score"))

    links = _links(node_index, edges, damping, n_nodes)
    salted_key = ["sender", "part"]
    is_broadcast = F.col("sender") <= MAX_BROADCAST_SCORES
    all_broadcast = n_nodes - n_dangling <= MAX_BROADCAST_SCORES
    # The dangling pool's score is always broadcast, so these links cover every node.
    by_target = links.filter(is_broadcast).repartition("receiver")
    by_source = (
        links.filter(~is_broadcast)
        .repartition(*salted_key)
        .sortWithinPartitions(*salted_key)
    )

    n_parts = F.max("receiver_parts").alias("n_parts")
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part")
    uniform_score = (
        F.when(F.col("receiver") == _DANGLING_POOL_ID, n_dangling).otherwise(1)
        / n_nodes
    )
    contrib_sum = sum_or_zero(F.col("score") * F.col("share"))
    new_score = (1 - damping) * uniform_score + contrib_sum
    with cached(by_target), cached(by_source):
        scores = by_target.groupBy("receiver").agg(
            n_parts, uniform_score.alias("score")
        )
        for iteration in range(1, iterations + 1):
            source_scores = scores.withColumnRenamed("receiver", "sender")
            broadcast_scores = F.broadcast(
                source_scores.filter(is_broadcast).select("sender", "score")
            )
            contribs = by_target.join(broadcast_scores, "sender", "left")
            scores = contribs.groupBy("receiver").agg(n_parts, new_score.alias("score"))
            if not all_broadcast:
                salted_scores = source_scores.filter(~is_broadcast).select(
                    "sender", exploded_salt, "score"
                )
                shuffled_sums = (
                    by_source.join(salted_scores, salted_key)
                    .groupBy("receiver")
                    .agg(contrib_sum)
                )
                scores = scores.join(
                    shuffled_sums.toDF("receiver", "rest"), "receiver", "left"
                ).selectExpr("receiver", "n_parts", "score + nvl(rest, 0) AS score")
            if (
                not all_broadcast
                or iteration % _ITERATIONS_PER_WRITE == 0
                or iteration == iterations
            ):
                scores = materialize(scores)
    return node_index.join(scores, F.col("number") == F.col("receiver")).select(
        "node", "score"
    )


def _links(
    node_index: DataFrame, edges: DataFrame, damping: float, n_nodes: int
) -> DataFrame:
    """Build the transition weight (``share``) from each ``sender`` to each ``receiver``.

    Links are salted by ``part``. Each link also carries its receiver's number of salt buckets.
    """
    sources = node_index.select(
        F.col("node").alias("source"),
        F.col("number").alias("sender"),
        "n_parts",
        "all_weight",
    )
    targets = node_index.select(
        F.col("node").alias("target"),
        F.col("number").alias("receiver"),
        F.col("n_parts").alias("receiver_parts"),
    )
    receiver_cols = ["receiver", "receiver_parts"]
    share = (damping * F.col("weight") / F.col("all_weight")).alias("share")
    edge_links = lookup_join(
        lookup_join(edges, sources, ["source"]), targets, ["target"]
    ).select(*receiver_cols, "sender", "n_parts", share)
    from_pool = targets.select(
        *receiver_cols, *map(F.lit, [_DANGLING_POOL_ID, 1, damping / n_nodes])
    )
    salt = F.pmod(F.xxhash64("receiver"), "n_parts").alias("part")
    links = materialize(
        edge_links.union(from_pool).select(*receiver_cols, "sender", salt, "share")
    )
    # Every contribution to a dangling node is also added to the dangling pool.
    to_pool = (
        links.filter(F.isnull("receiver_parts"))
        .groupBy("sender", "part")
        .agg(F.sum("share").alias("share"))
        .withColumns({"receiver": F.lit(_DANGLING_POOL_ID), "receiver_parts": F.lit(1)})
    )
    return links.unionByName(to_pool)
