"""Queries for the four standard business questions and the post-load row counts.

Dimension ids are not unique, and a play counts once for each dimension row with its id. Plays are
pre-aggregated by id before the join, so that neither a heavily played song nor an id with many
dimension rows multiplies the rows that are shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.times import calendar_units
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_n
from starmart.plans.star import read_songplays, read_star_schema
from starmart.sources.inputs import read_staging
from starmart.storage.scratch import materialize

# Question text, in report order.
QUESTIONS = {
    "most_played_song": "What is the most played song?",
    "most_popular_artist": "What is the most popular artist?",
    "busiest_hours": "What are the 3 hours in a day where traffic is the biggest?",
    "most_played_year": "What is the most played year for all songs?",
}
UNKNOWN_YEAR = 0
N_BUSIEST_HOURS = 3


def aggregate_play_counts(songplays: DataFrame) -> DataFrame:
    """Project each play to its song id, artist id and hour, with a count ``n`` of 1 to sum later.

    The hour is derived with the same expression as the time dimension. Every start time has
    exactly one row there, so a join would give the same hour at the cost of a shuffle.
    """
    return songplays.select(
        F.col("sp_song_id").alias("song_id"),
        F.col("sp_artist_id").alias("artist_id"),
        calendar_units(F.col("sp_start_time"))["hour"].alias("hour"),
        F.lit(1).alias("n"),
    )


def get_top_title(play_counts: DataFrame, song: DataFrame) -> DataFrame:
    """Return the most played title. Different songs with the same title are counted together."""
    return _rank_by_plays(_with_play_counts(song, play_counts, "song_id"), "title")


def get_top_artist_name(play_counts: DataFrame, artist: DataFrame) -> DataFrame:
    """Return the most played artist name. An artist listed with two locations is counted twice."""
    return _rank_by_plays(_with_play_counts(artist, play_counts, "artist_id"), "name")


def get_top_hours(play_counts: DataFrame) -> DataFrame:
    """Return the three busiest hours of the day, including plays with no catalogue match."""
    return _rank_by_plays(
        play_counts.filter(F.col("hour").isNotNull()), "hour", N_BUSIEST_HOURS
    )


def get_top_release_year(play_counts: DataFrame, song: DataFrame) -> DataFrame:
    """Return the release year with the most plays, excluding songs whose year is unknown."""
    songs_with_year = song.filter(F.col("year") != UNKNOWN_YEAR)
    return _rank_by_plays(
        _with_play_counts(songs_with_year, play_counts, "song_id"), "year"
    )


def _with_play_counts(
    dimension: DataFrame, play_counts: DataFrame, key: str
) -> DataFrame:
    totals = (
        play_counts.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("n").alias("n"))
    )
    return lookup_join(dimension, totals, [key])


def _rank_by_plays(play_counts: DataFrame, group_col: str, limit: int = 1) -> DataFrame:
    """Rank by total plays, breaking ties by ascending ``group_col`` for deterministic results."""
    totals = play_counts.groupBy(group_col).agg(F.sum("n").alias("n"))
    top_rows = top_n(totals, [F.desc("n"), F.asc_nulls_last(group_col)], limit)
    return top_rows.select("rank", group_col, "n")


def answer_questions(
    songplays: DataFrame, song: DataFrame, artist: DataFrame
) -> DataFrame:
    """Return all four answers as strings, using a single scan of the fact table."""
    id_cols = ["song_id", "artist_id"]
    by_ids_or_hour = aggregate_play_counts(songplays).groupingSets(
        [id_cols, ["hour"]], *id_cols, "hour"
    )
    play_counts = materialize(by_ids_or_hour.agg(F.sum("n").alias("n")))
    answers = {
        "most_played_song": get_top_title(play_counts, song),
        "most_popular_artist": get_top_artist_name(play_counts, artist),
        "busiest_hours": get_top_hours(play_counts),
        "most_played_year": get_top_release_year(play_counts, song),
    }
    return union_all(
        answers[question_key]
        .toDF("rank", "answer", "n")
        .select(
            F.lit(question_no).alias("question_no"),
            F.lit(question_key).alias("item"),
            F.lit(question).alias("question"),
            "rank",
            F.col("answer").cast("string"),
            "n",
        )
        for question_no, (question_key, question) in enumerate(
            QUESTIONS.items(), start=1
        )
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, with its ``table_name`` and row count ``n``."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("n"))
        for name, df in tables.items()
    )


def most_played_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played song title."""
    songplays, song = read_star_schema(spark, data_dir, "songplays", "song").values()
    return get_top_title(aggregate_play_counts(songplays), song).drop("rank")


def most_popular_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played artist name."""
    songplays, artist = read_star_schema(
        spark, data_dir, "songplays", "artist"
    ).values()
    return get_top_artist_name(aggregate_play_counts(songplays), artist).drop("rank")


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hours of the day with the most plays."""
    return get_top_hours(aggregate_play_counts(read_songplays(spark, data_dir)))


def most_played_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release year with the most plays."""
    songplays, song = read_star_schema(spark, data_dir, "songplays", "song").values()
    return get_top_release_year(aggregate_play_counts(songplays), song).drop("rank")


def question_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four business questions and their answers in one report."""
    answers = answer_questions(
        **read_star_schema(spark, data_dir, "songplays", "song", "artist")
    )
    return answers.select("question_no", "question", "rank", "answer")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the two staging tables and the five star schema tables."""
    logdata, songs = read_staging(spark, data_dir)
    return count_table_rows(
        {"logdata": logdata, "songs": songs, **read_star_schema(spark, data_dir)}
    )
