"""Approximate metrics from fixed-size sketches that can be merged across tasks and days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.events import is_play
from starmart.functions.times import event_date, play_date, week_start
from starmart.operators.activity import SESSION_KEYS, get_user_events, get_user_plays
from starmart.plans.star import read_songplays
from starmart.sources.inputs import read_input
from starmart.storage.scratch import resolve_output_location
from starmart.storage.tables import Table

# 2^14 buckets or samples give a standard error of about 0.8%. Small sets take far less space.
SKETCH_BITS = 14
SESSION_PERCENTILES = [25, 50, 75, 90, 99]
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def build_daily_listener_sketches(songplays: DataFrame) -> DataFrame:
    """Compute the exact play count and a HyperLogLog sketch of listeners per artist and day."""
    listener_sketch = F.hll_sketch_agg(F.col("sp_user_id").cast("int"), SKETCH_BITS)
    return (
        songplays.dropna(subset="sp_artist_id")
        .groupBy(
            F.col("sp_artist_id").alias("artist_id"), play_date().alias("play_date")
        )
        .agg(F.count("*").alias("n_plays"), listener_sketch.alias("sketch"))
    )


def estimate_monthly_listeners(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into monthly play counts and listener estimates per artist."""
    month = F.trunc("play_date", "month").alias("month_start")
    return daily_sketches.groupBy("artist_id", month).agg(
        F.sum("n_plays").alias("n_plays"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"),
    )


def build_weekly_listener_sketches(logdata: DataFrame) -> DataFrame:
    """Build a theta sketch of listeners per week. Unlike HyperLogLog, it supports intersection."""
    return (
        get_user_plays(logdata)
        .groupBy(week_start(event_date()).alias("week"))
        .agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_listener_overlap(weekly_sketches: DataFrame) -> DataFrame:
    """Estimate the listener union and intersection sizes for every pair of weeks.

    The input has one row per week, so the pair count depends on the date range, not event volume.
    """
    weeks = weekly_sketches.withColumn(
        "number", F.row_number().over(Window.orderBy("week"))
    )
    earlier = weeks.select(
        "number", F.col("week").alias("week_a"), F.col("sketch").alias("a")
    )
    later = weeks.filter(F.col("number") > 1).select(
        F.explode(F.sequence(F.lit(1), F.col("number") - 1)).alias("number"),
        F.col("week").alias("week_b"),
        F.col("sketch").alias("b"),
    )
    n_union = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    n_intersection = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return later.join(earlier, "number").select(
        "week_a",
        "week_b",
        n_union.alias("n_either"),
        F.least(n_intersection, n_union).alias("n_both"),
    )


def estimate_session_length_percentiles(logdata: DataFrame) -> DataFrame:
    """Estimate session length percentiles per plan.

    A session with events on both plans is assigned to its maximum ``level``.
    """
    sessions = (
        get_user_events(logdata)
        .groupBy(*SESSION_KEYS)
        .agg(
            (F.max("ts") - F.min("ts")).alias("length_ms"),
            F.max("level").alias("level"),
        )
    )
    fractions = [percent / 100 for percent in SESSION_PERCENTILES]
    length_percentiles = F.percentile_approx(
        "length_ms", fractions, PERCENTILE_ACCURACY
    )
    length_by_percentile = F.map_from_arrays(F.lit(SESSION_PERCENTILES), "lengths")
    return (
        sessions.groupBy("level")
        .agg(F.count("*").alias("n_sessions"), length_percentiles.alias("lengths"))
        .select("*", F.explode(length_by_percentile).alias("percentile", "length_ms"))
        .select("level", "percentile", "n_sessions", "length_ms")
    )


def find_heavy_hitter_songs(logdata: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all songs above ``min_share`` of total plays, and none below half that threshold.

    A frequent-items sketch with ``10 / min_share`` counters overestimates by less than
    ``0.4 * min_share`` of total plays and never underestimates, regardless of catalogue size.
    """
    n_counters = round(10 / min_share)
    song_key = F.to_json(F.struct("artist", "song"))
    top_songs = F.call_function(
        "approx_top_k", song_key, F.lit(round(2 / min_share)), F.lit(n_counters)
    )
    return (
        logdata.filter(is_play())
        .dropna(subset=["artist", "song"])
        .agg(F.count("*").alias("all_plays"), top_songs.alias("leaders"))
        .select("all_plays", F.inline("leaders").alias("name", "est_plays"))
        .filter(F.col("est_plays") >= F.col("all_plays") * min_share)
        .withColumn("name", F.from_json("name", "artist string, song string"))
        .select("name.*", "est_plays")
    )


def _materialize_sketches(
    sketches: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    spark = sketches.sparkSession
    table = Table(
        spark, resolve_output_location(spark, output_dir, name), sketches.schema
    )
    table.replace(sketches)
    return table.read()


def approx_listener_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily listener sketches and estimate monthly listeners per artist from them alone."""
    sketches = build_daily_listener_sketches(read_songplays(spark, data_dir))
    return estimate_monthly_listeners(
        _materialize_sketches(sketches, output_dir, "artist_listener_sketches")
    )


def approx_returning_listeners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weekly listener sketches and use them to estimate listener overlap between weeks."""
    sketches = build_weekly_listener_sketches(read_input(spark, data_dir, "logdata"))
    return estimate_listener_overlap(
        _materialize_sketches(sketches, output_dir, "weekly_listener_sketches")
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of session length for each plan."""
    return estimate_session_length_percentiles(read_input(spark, data_dir, "logdata"))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs with more than 0.1% of all plays, in a single pass with fixed memory."""
    return find_heavy_hitter_songs(read_input(spark, data_dir, "logdata"))
