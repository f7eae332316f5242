"""A denormalized export of the star schema for tools that do not support joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.times import calendar_units
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_n_per_group
from starmart.plans.star import read_star_schema
from starmart.schemas import SONGPLAY_VALUES
from starmart.storage.scratch import materialize, resolve_output_location

# Approximate maximum number of rows to broadcast per dimension.
MAX_BROADCAST_KEYS = 400_000


def denormalize_songplays(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return each fact row exactly once, enriched with user, song, artist and time attributes.

    If an id has multiple dimension rows, the first in ascending order is used. Time attributes are
    derived with the same expressions as the time dimension, which avoids shuffling the wide rows.
    """
    users = star["users"].select(
        F.col("user_id").cast("string").alias("sp_user_id"),
        F.col("level").alias("sp_level"),
        "first_name",
        "last_name",
        "gender",
    )
    song = star["song"].select(
        F.col("song_id").alias("sp_song_id"),
        "title",
        F.col("year").alias("release_year"),
    )
    artist = star["artist"].select(
        F.col("artist_id").alias("sp_artist_id"),
        F.col("name").alias("artist_name"),
        F.col("location").alias("artist_location"),
    )
    # Sorting makes equal values adjacent, which improves shuffle compression of long strings.
    sort_cols = ["sp_user_agent", "sp_location", "sp_user_id", "sp_start_time"]
    plays = materialize(
        star["songplays"].select(*SONGPLAY_VALUES).sortWithinPartitions(*sort_cols)
    )
    dimensions = {("sp_user_id", "sp_level"): users, ("sp_song_id",): song}
    wide_df = _join_dimensions(plays, dimensions | {("sp_artist_id",): artist})
    units = calendar_units(F.col("sp_start_time"))
    return wide_df.withColumns(
        {unit: units[unit] for unit in ["year", "month", "hour", "weekday"]}
    )


def _deduplicate_dimension(dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    order_by = [
        F.asc_nulls_last(column) for column in dimension.columns if column not in keys
    ]
    return materialize(
        top_n_per_group(dimension.dropna(subset=keys), keys, order_by, 1).drop("rank")
    )


def _join_dimensions(
    plays: DataFrame, dimensions: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Left-join ``plays`` to ``dimensions``, a mapping from join keys to dimension table.

    For a large dimension, only the rows referenced by a sample of the plays are broadcast. Plays
    whose keys are not in the sample fall back to a shuffle join.
    """
    sampled_plays = plays.sample(
        min(1.0, MAX_BROADCAST_KEYS / max(plays.count(), 1)), seed=1
    )
    enriched = plays
    is_resolved = F.lit(True)
    full_dimensions = {}
    for keys, dimension in dimensions.items():
        lookup_df = full_dimensions[keys] = _deduplicate_dimension(dimension, keys)
        if lookup_df.count() <= MAX_BROADCAST_KEYS:
            full_dimensions[keys] = F.broadcast(lookup_df)
        else:
            marker_col = f"_found_{keys[0]}"
            sampled_keys = sampled_plays.select(
                *keys, F.lit(True).alias(marker_col)
            ).distinct()
            lookup_df = materialize(lookup_join(sampled_keys, lookup_df, keys, "left"))
            is_resolved &= F.col(marker_col).isNotNull()
        enriched = lookup_join(enriched, F.broadcast(lookup_df), keys, "left")
    fallback_df = enriched.filter(~is_resolved).select(*plays.columns)
    for keys, dimension in full_dimensions.items():
        fallback_df = lookup_join(fallback_df, dimension, keys, "left")
    return enriched.filter(is_resolved).select(*fallback_df.columns).union(fallback_df)


def export_by_month(wide_df: DataFrame, location: str) -> None:
    """Write Parquet partitioned by ``year`` and ``month``, overwriting any previous export."""
    (
        wide_df.hint("rebalance", "year", "month")
        .write.partitionBy("year", "month")
        .option("partitionOverwriteMode", "static")
        .parquet(location, "overwrite")
    )


def songplays_wide_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the denormalized fact table and return the exported rows."""
    location = resolve_output_location(spark, output_dir, "songplays_wide")
    wide_df = denormalize_songplays(read_star_schema(spark, data_dir, omit=()))
    export_by_month(wide_df, location)
    return spark.read.schema(wide_df.schema).parquet(location).select(*wide_df.columns)
