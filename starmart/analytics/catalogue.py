"""Catalogue coverage reports by release decade and artist location."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.plans.star import read_songplays
from starmart.sources.inputs import read_input


def min_known_year() -> Column:
    """Return an aggregate for a song's earliest positive catalogue year, or null if it has none."""
    return F.min(F.when(F.col("year") > 0, F.col("year")))


def aggregate_by_decade(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count songs, unplayed songs, plays and listeners per release decade (null if unknown)."""
    items = (
        songs.dropna(subset="song_id")
        .groupBy(F.col("song_id").alias("item"))
        .agg((min_known_year() - min_known_year() % 10).alias("decade"))
    )
    return _aggregate_play_metrics(items, ["decade"], songplays, "sp_song_id").select(
        "decade",
        F.col("n_items").alias("n_songs"),
        (F.col("n_items") - F.col("n_played")).alias("n_unplayed"),
        "n_plays",
        "n_listeners",
    )


def aggregate_by_artist_location(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count artists, plays and listeners per one-degree grid cell.

    Artists without valid coordinates are grouped under a null cell.
    """
    latitude = F.col("artist_latitude")
    longitude = F.col("artist_longitude")
    has_valid_coords = latitude.between(-90, 90) & longitude.between(-180, 180)
    coords = F.min(F.when(has_valid_coords, F.struct(latitude, longitude)))
    items = (
        songs.dropna(subset="artist_id")
        .groupBy(F.col("artist_id").alias("item"))
        .agg(
            F.floor(coords["artist_latitude"]).cast("int").alias("lat_cell"),
            F.floor(coords["artist_longitude"]).cast("int").alias("lon_cell"),
        )
    )
    cell_cols = ["lat_cell", "lon_cell"]
    return _aggregate_play_metrics(items, cell_cols, songplays, "sp_artist_id").select(
        *cell_cols, F.col("n_items").alias("n_artists"), "n_plays", "n_listeners"
    )


def _aggregate_play_metrics(
    items: DataFrame, group_cols: Sequence[str], songplays: DataFrame, item_col: str
) -> DataFrame:
    """Count catalogue items, played items, plays and distinct listeners per group."""
    plays = songplays.select(F.col(item_col).alias("item"), "sp_user_id").dropna(
        subset="item"
    )
    play_metrics = (
        lookup_join(plays, items, ["item"])
        .groupBy(*group_cols)
        .agg(
            F.count_distinct("item").alias("n_played"),
            F.count("*").alias("n_plays"),
            F.count_distinct("sp_user_id").alias("n_listeners"),
        )
    )
    item_counts = items.groupBy(*group_cols).agg(F.count("*").alias("n_items"))
    return lookup_join(item_counts, play_metrics, group_cols, "left").fillna(
        0, ["n_played", "n_plays", "n_listeners"]
    )


def catalogue_reach_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the catalogue is played and unplayed, by release decade."""
    return aggregate_by_decade(
        read_songplays(spark, data_dir), read_input(spark, data_dir, "songs")
    )


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays and listeners by artist location."""
    return aggregate_by_artist_location(
        read_songplays(spark, data_dir), read_input(spark, data_dir, "songs")
    )
