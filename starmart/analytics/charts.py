"""Song and artist rankings. Ties are broken by lowest ID to keep results deterministic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.times import play_date, week_start
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_n_per_group, with_count_rank, with_row_number
from starmart.operators.sequences import with_running
from starmart.plans.star import read_songplays, read_star_schema
from starmart.storage.scratch import materialize

_SONGS_PER_BUCKET = 100_000


def rank_daily_songs(
    songplays: DataFrame, song: DataFrame, size: int = 10
) -> DataFrame:
    """Return each day's top ``size`` songs by play count, with titles and listener counts.

    If a song ID has several titles, the one that sorts first is used.
    """
    daily_counts = (
        songplays.dropna(subset="sp_song_id")
        .groupBy(play_date().alias("play_date"), F.col("sp_song_id").alias("song_id"))
        .agg(
            F.count("*").alias("n_plays"),
            F.count_distinct("sp_user_id").alias("n_listeners"),
        )
    )
    top_songs = top_n_per_group(
        daily_counts, ["play_date"], [F.desc("n_plays"), "song_id"], size
    )
    titles = song.groupBy("song_id").agg(F.min("title").alias("title"))
    return top_songs.join(titles, "song_id").select(
        "play_date", "rank", "song_id", "title", "n_plays", "n_listeners"
    )


def rank_weekly_artists(songplays: DataFrame, size: int = 20) -> DataFrame:
    """Return each week's top ``size`` artists by play count, with their previous week's rank.

    The previous rank is reported even if it was outside the top ``size``.
    """
    weekly_counts = (
        songplays.dropna(subset="sp_artist_id")
        .groupBy(
            week_start(play_date()).alias("week_start"),
            F.col("sp_artist_id").alias("artist_id"),
        )
        .agg(F.count("*").alias("n_plays"))
    )
    ranked = with_row_number(
        weekly_counts, [F.desc("n_plays"), "artist_id"], within=["week_start"]
    )
    rank = F.col("position").cast("int")
    top_artists = ranked.filter(rank <= size).withColumn("rank", rank)
    previous_week = ranked.select(
        F.date_add("week_start", 7).alias("week_start"),
        "artist_id",
        rank.alias("previous_rank"),
        F.col("n_plays").alias("previous_plays"),
    )
    return top_artists.join(previous_week, ["week_start", "artist_id"], "left").select(
        "week_start",
        "rank",
        "artist_id",
        "n_plays",
        "previous_rank",
        F.coalesce("previous_plays", F.lit(0)).alias("previous_plays"),
        (F.col("previous_rank") - F.col("rank")).alias("rank_gain"),
    )


def rank_artists_by_location(songplays: DataFrame, size: int = 3) -> DataFrame:
    """Return each location's top artists, with local play share and lift over global share."""
    play_counts = materialize(
        songplays.dropna(subset=["sp_location", "sp_artist_id"])
        .groupBy(
            F.col("sp_location").alias("location"),
            F.col("sp_artist_id").alias("artist_id"),
        )
        .agg(F.count("*").alias("n_plays"))
    )
    by_location = play_counts.groupBy("location").agg(
        F.sum("n_plays").alias("location_plays")
    )
    by_artist = play_counts.groupBy("artist_id").agg(
        F.sum("n_plays").alias("artist_plays")
    )
    total_plays = play_counts.agg(F.sum("n_plays")).scalar()
    top_artists = top_n_per_group(
        play_counts, ["location"], [F.desc("n_plays"), "artist_id"], size
    )
    share = F.col("n_plays") / F.col("location_plays")
    return lookup_join(
        top_artists.join(by_location, "location"), by_artist, ["artist_id"]
    ).select(
        "location",
        "rank",
        "artist_id",
        "n_plays",
        share.alias("share"),
        (share / (F.col("artist_plays") / total_plays)).alias("lift"),
    )


def rank_artists_by_plays(songplays: DataFrame, artist: DataFrame) -> DataFrame:
    """Rank all played artists by play count.

    ``n_joined`` is the row count a direct join to the artist dimension gives, including fan-out.
    """
    play_counts = materialize(
        songplays.dropna(subset="sp_artist_id")
        .groupBy(F.col("sp_artist_id").alias("artist_id"))
        .agg(F.count("*").alias("n_plays"))
    )
    unique_artists = artist.groupBy("artist_id").agg(
        F.min("name").alias("name"), F.count("*").alias("n_descriptions")
    )
    n_joined = F.col("n_plays") * F.col("n_descriptions")
    return (
        with_count_rank(play_counts, "n_plays")
        .join(unique_artists, "artist_id")
        .select("artist_id", "name", "n_plays", n_joined.alias("n_joined"), "rank")
    )


def compute_cumulative_song_plays(songplays: DataFrame) -> DataFrame:
    """Rank all played songs by play count, with cumulative plays and cumulative share."""
    play_counts = (
        songplays.dropna(subset="sp_song_id")
        .groupBy(F.col("sp_song_id").alias("song_id"))
        .agg(F.count("*").alias("n_plays"))
    )
    ranked = with_row_number(play_counts, [F.desc("n_plays"), "song_id"])
    running_totals = with_running(
        ranked,
        [],
        "cumulative_plays",
        F.sum,
        F.col("n_plays"),
        along="position",
        slice_width=_SONGS_PER_BUCKET,
    )
    total_plays = ranked.agg(F.sum("n_plays")).scalar()
    return running_totals.withColumn(
        "cumulative_share", F.col("cumulative_plays") / total_plays
    )


def daily_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most played songs of each day."""
    return rank_daily_songs(**read_star_schema(spark, data_dir, "songplays", "song"))


def weekly_artist_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly top 20 artists and their week-over-week rank changes."""
    return rank_weekly_artists(read_songplays(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three most played artists in each listener location."""
    return rank_artists_by_location(
        read_songplays(spark, data_dir, omit=["sp_user_agent"])
    )


def artist_plays_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists, counting each play once, and report fan-out from duplicate dimension keys."""
    return rank_artists_by_plays(
        **read_star_schema(spark, data_dir, "songplays", "artist")
    )


def play_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the long-tail curve: cumulative share of plays by song popularity rank."""
    return compute_cumulative_song_plays(read_songplays(spark, data_dir))
