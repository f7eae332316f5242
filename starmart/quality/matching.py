"""Measure how well logged plays match the catalogue, and fuzzy-match the unmatched ones.

Plays are pre-aggregated by title, artist and length, so a popular song is one row in every join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_or_zero
from starmart.functions.events import is_play
from starmart.functions.values import any_null, normalize_text
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join, null_safe_anti_join
from starmart.operators.similar_text import fuzzy_join
from starmart.plans.star import RECORDING_KEY, select_recordings
from starmart.sources.inputs import read_staging
from starmart.storage.scratch import materialize

JOIN_KEYS = {
    "title": ["song"],
    "title_artist": ["song", "artist"],
    "title_artist_duration": ["song", "artist", "length"],
}


def aggregate_plays_by_recording(logdata: DataFrame) -> DataFrame:
    """Return each recording's play count, including duplicates, and first and last timestamps."""
    return (
        logdata.filter(is_play())
        .groupBy(*RECORDING_KEY)
        .agg(
            F.count("*").alias("n_plays"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def find_unmatched_recordings(logdata: DataFrame, songs: DataFrame) -> DataFrame:
    """Return play statistics for recordings with no exact match in the catalogue."""
    return null_safe_anti_join(
        aggregate_plays_by_recording(logdata),
        _get_catalogue_keys(songs, RECORDING_KEY),
        RECORDING_KEY,
    )


def _get_catalogue_keys(songs: DataFrame, join_key: list[str]) -> DataFrame:
    return select_recordings(songs).select(*join_key).dropna().distinct()


def compare_join_keys(logdata: DataFrame, songs: DataFrame) -> DataFrame:
    """For each join key, count the plays that match zero, one or multiple song ids."""
    play_counts = materialize(
        aggregate_plays_by_recording(logdata).select(*RECORDING_KEY, "n_plays")
    )
    n_candidates = F.col("n_candidates")
    n_plays = F.col("n_plays")

    def evaluate_join_key(name: str, join_key: list[str]) -> DataFrame:
        candidate_counts = (
            select_recordings(songs)
            .dropna(subset=join_key)
            .groupBy(*join_key)
            .agg(F.count_distinct("song_id").alias("n_candidates"))
        )
        joined_df = lookup_join(play_counts, candidate_counts, join_key, "left").fillna(
            0, "n_candidates"
        )
        return joined_df.select(
            F.lit(name).alias("join_key"),
            sum_or_zero(F.when(n_candidates == 0, n_plays)).alias("n_unmatched"),
            sum_or_zero(F.when(n_candidates == 1, n_plays)).alias("n_unique"),
            sum_or_zero(F.when(n_candidates > 1, n_plays)).alias("n_ambiguous"),
            F.coalesce(F.max(n_candidates), F.lit(0)).alias("max_candidates"),
        )

    return union_all(
        evaluate_join_key(name, join_key) for name, join_key in JOIN_KEYS.items()
    )


def classify_unmatched_recordings(logdata: DataFrame, songs: DataFrame) -> DataFrame:
    """Label each unmatched recording with a ``reason`` based on its best partial match."""
    unmatched_df = find_unmatched_recordings(logdata, songs)
    for name in ("title_artist", "title"):
        catalogue_keys = _get_catalogue_keys(songs, JOIN_KEYS[name]).withColumn(
            f"has_{name}", F.lit(True)
        )
        unmatched_df = lookup_join(
            unmatched_df, catalogue_keys, JOIN_KEYS[name], "left"
        )
    reason = (
        F.when(any_null(RECORDING_KEY), "incomplete")
        .when(F.col("has_title_artist"), "other_duration")
        .when(F.col("has_title"), "other_artist")
        .otherwise("unknown_title")
    )
    return unmatched_df.select(
        *RECORDING_KEY, reason.alias("reason"), "n_plays", "first_ts", "last_ts"
    )


def find_closest_songs(
    logdata: DataFrame,
    songs: DataFrame,
    max_edits: int = 2,
    length_tolerance: float = 0.5,
) -> DataFrame:
    """Find the best fuzzy catalogue match for each unmatched recording.

    Ignoring case and surrounding spaces, a candidate must have the same artist, a title within
    edit distance ``max_edits`` and a duration less than ``length_tolerance`` seconds away.
    Candidates are ranked by edit distance, then duration difference, then lowest song id.
    """
    # Bucket durations by the tolerance window's width, so each window spans only two buckets.
    bucket_width = 2 * length_tolerance
    lower_bucket = F.rint((F.col("length") - length_tolerance) / bucket_width)
    upper_bucket = F.rint((F.col("length") + length_tolerance) / bucket_width)
    buckets = F.array_distinct(
        F.array(lower_bucket, F.rint(F.col("length") / bucket_width), upper_bucket)
    )
    unmatched_df = (
        find_unmatched_recordings(logdata, songs)
        .dropna(subset=RECORDING_KEY)
        .select(
            *RECORDING_KEY,
            "n_plays",
            normalize_text("artist").alias("artist_key"),
            normalize_text("song").alias("played_title"),
            F.explode(buckets).alias("band"),
        )
    )
    catalogue = (
        songs.dropna(subset=["song_id", "artist_name", "duration"])
        .select(
            "song_id",
            "duration",
            normalize_text("artist_name").alias("artist_key"),
            normalize_text("title").alias("listed_title"),
            F.rint(F.col("duration") / bucket_width).alias("band"),
        )
        .distinct()
    )
    duration_diff = F.abs(F.col("duration") - F.col("length"))
    best_match = F.min(F.struct("distance", duration_diff.alias("gap"), "song_id"))
    blocking_key = ["artist_key", "band"]
    return (
        fuzzy_join(
            unmatched_df,
            "played_title",
            catalogue,
            "listed_title",
            blocking_key,
            max_edits,
        )
        .filter(duration_diff < length_tolerance)
        .groupBy(*RECORDING_KEY, "n_plays")
        .agg(
            best_match["song_id"].alias("song_id"),
            best_match["distance"].alias("title_distance"),
        )
        .select(*RECORDING_KEY, "song_id", "title_distance", "n_plays")
    )


def join_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare catalogue join keys: title, title + artist, and title + artist + duration."""
    return compare_join_keys(*read_staging(spark, data_dir))


def catalogue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played recordings with no catalogue match, with the reason and play count."""
    return classify_unmatched_recordings(*read_staging(spark, data_dir))


def fuzzy_catalogue_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match plays left unmatched due to case, spacing, typos or rounded durations."""
    return find_closest_songs(*read_staging(spark, data_dir))
