"""Top-N, row numbering and ranking without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.storage.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, with a 1-based ``rank``."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows sorted by ``order_by``, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``), so a large
    group is never shuffled to one task in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number sorted by ``order_by``, restarting for each ``within`` group.

    Rows are range-sorted and numbered within each partition, then offset using the cumulative
    partition sizes. The sorted rows are materialized so that the count and the final pass see
    the same partitions even if executors are lost.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order_by).withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    offset_keys = [*within, "_part"]
    cumulative_count = F.sum("_size").over(Window.partitionBy(*within).orderBy("_part"))
    offsets = (
        sorted_df.groupBy(*offset_keys)
        .agg(F.count("*").alias("_size"), F.max("_serial").alias("_last"))
        .select(*offset_keys, (cumulative_count - F.col("_last")).alias("_shift"))
    )
    if not within:
        # Safe to broadcast: without groups there is one offset per partition at any row count.
        offsets = F.broadcast(offsets)
    row_number = F.col("_serial") + F.col("_shift")
    return lookup_join(sorted_df, offsets, offset_keys).select(
        *df.columns, row_number.alias(output_col)
    )


def with_count_rank(df: DataFrame, count_col: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a greater value in ``count_col``.

    Only the distinct counts are sorted and broadcast. Counts that sum to N have at most
    sqrt(2 N) distinct values.
    """
    cumulative_count = F.sum("_tied").over(Window.orderBy(F.desc(count_col)))
    ranks = (
        df.groupBy(count_col)
        .agg(F.count("*").alias("_tied"))
        .select(count_col, (cumulative_count - F.col("_tied") + 1).alias("rank"))
    )
    return lookup_join(df, F.broadcast(ranks), [count_col])
