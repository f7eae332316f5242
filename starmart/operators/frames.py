"""Small helpers for combining, reusing and writing DataFrames."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the schema's columns."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions to keep them busy."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps one action's straggler tasks from leaving the cluster idle. If any action fails, the
    first failure is raised after all of them have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
