"""Connected components using alternating large-star and small-star steps.

The number of iterations grows with the logarithm of a component's size rather than with its
diameter (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014). No step
collects a node's neighbours, so high-degree nodes do not become a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.storage.scratch import materialize


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` has two columns of nodes. The roots themselves are omitted from the result.
    """
    non_loop_edges = edge_list.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = materialize(
        non_loop_edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Rewire each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    other_endpoint = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _get_min_neighbours(edges), ["node"])
    return joined.select(
        other_endpoint.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    violation_flags = endpoints.groupBy("end").agg(
        ((F.max("points") == 1) & (F.count("*") > 1)).alias("open")
    )
    return violation_flags.filter("open").isEmpty()
