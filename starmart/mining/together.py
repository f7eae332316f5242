"""Market basket analysis of songs and artists that co-occur in sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.baskets import (
    find_frequent_items,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from starmart.operators.joins import lookup_join
from starmart.plans.star import read_songplays
from starmart.storage.scratch import materialize


def build_session_baskets(songplays: DataFrame, item_col: str) -> DataFrame:
    """Build one ``basket`` per session from the distinct non-null values of ``item_col``."""
    session_key = F.struct("sp_user_id", "sp_session_id")
    basket_items = songplays.dropna(subset=item_col).select(
        session_key.alias("basket"), F.col(item_col).alias("item")
    )
    return materialize(basket_items.distinct())


def find_frequent_song_pairs(songplays: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Return song pairs that co-occur in at least ``min_sessions`` sessions, with their lift."""
    baskets = build_session_baskets(songplays, "sp_song_id")
    song_support = find_frequent_items(baskets, min_sessions)
    pairs = find_frequent_pairs(baskets, min_sessions).toDF(
        "song_a", "song_b", "n_both"
    )
    pairs = lookup_join(pairs, song_support.toDF("song_a", "n_a"), ["song_a"])
    pairs = lookup_join(pairs, song_support.toDF("song_b", "n_b"), ["song_b"])
    total_sessions = baskets.agg(F.count_distinct("basket").cast("double")).scalar()
    lift = (
        F.col("n_both") * total_sessions / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return pairs.withColumn("lift", lift)


def find_frequent_artist_sets(
    songplays: DataFrame, min_sessions: int = 20
) -> DataFrame:
    """Return all sets of two or more artists found in at least ``min_sessions`` sessions."""
    return find_frequent_itemsets(
        build_session_baskets(songplays, "sp_artist_id"), min_sessions
    ).select(
        F.array_join("items", ",").alias("artist_ids"),
        F.size("items").alias("n_artists"),
        F.col("n_baskets").alias("n_sessions"),
    )


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs that share at least three sessions, for "listeners also played" lists."""
    return find_frequent_song_pairs(read_songplays(spark, data_dir))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of artists that share at least twenty sessions, as seeds for mixes."""
    return find_frequent_artist_sets(read_songplays(spark, data_dir))
