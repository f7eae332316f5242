"""Traffic reports: calendar rollups, plays by hour and weekday, and peak concurrency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import arg_max
from starmart.functions.times import SECOND_MS, calendar_units, event_date, play_date
from starmart.operators.activity import SESSION_KEYS, get_user_plays
from starmart.operators.sequences import interval_edges, with_next, with_running
from starmart.plans.star import read_songplays
from starmart.sources.inputs import read_input

WEEKDAYS = [
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
]

# Cap durations so end timestamps fit in 64 bits. A capped play still ends after any valid start.
_MAX_PLAY_SECONDS = 1e12


def build_calendar_rollup(songplays: DataFrame) -> DataFrame:
    """Count plays, users and sessions by day, month, year and overall, per plan and across plans.

    The fact table is pre-aggregated to one row per session, day and plan before being expanded
    into the eight grouping sets. Exact distinct counts are then plain row counts over successive
    rollups.
    """
    period_cols = ["year", "month", "day"]
    session_keys = ["sp_user_id", "sp_session_id"]
    group_cols = [*period_cols, "level"]
    date_parts = calendar_units(F.col("play_date"))
    session_days = (
        songplays.groupBy(play_date().alias("play_date"), "sp_level", *session_keys)
        .agg(F.count("*").alias("n_plays"))
        .withColumns(
            {
                "level": F.col("sp_level"),
                **{unit: date_parts[unit] for unit in period_cols},
            }
        )
    )
    grouping_sets = [
        [*period_cols[:depth], *level_cols, *session_keys]
        for depth in range(len(period_cols) + 1)
        for level_cols in (["level"], [])
    ]
    total_plays = F.sum("n_plays").alias("n_plays")
    grain = (
        F.when(F.isnull("year"), "all")
        .when(F.isnull("month"), "year")
        .when(F.isnull("day"), "month")
        .otherwise("day")
    )
    return (
        session_days.groupingSets(grouping_sets, *group_cols, *session_keys)
        .agg(total_plays)
        .groupBy(*group_cols, "sp_user_id")
        .agg(total_plays, F.count("*").alias("n_sessions"))
        .groupBy(*group_cols)
        .agg(
            total_plays,
            F.count("*").alias("n_users"),
            F.sum("n_sessions").alias("n_sessions"),
        )
        .select(grain.alias("grain"), "*")
    )


def pivot_plays_by_hour_and_weekday(songplays: DataFrame) -> DataFrame:
    """Pivot play counts into 24 hourly rows with one column per weekday."""
    date_parts = calendar_units(F.col("sp_start_time"))
    weekday_counts = [
        F.count_if(F.col("weekday") == index).alias(name)
        for index, name in enumerate(WEEKDAYS)
    ]
    counts = songplays.withColumns(date_parts).groupBy("hour").agg(*weekday_counts)
    hours = songplays.sparkSession.range(24).select(
        F.col("id").cast("int").alias("hour")
    )
    return hours.join(counts, "hour", "left").fillna(0)


def compute_daily_peak_concurrency(logdata: DataFrame) -> DataFrame:
    """Compute the number of plays started, peak concurrency and peak timestamp for each day.

    Concurrency is measured at play start times. A play ends after its length, rounded down to
    whole seconds, or when the session's next play starts, whichever comes first.
    """
    duration_seconds = F.floor(F.least(F.max("length"), F.lit(_MAX_PLAY_SECONDS)))
    plays = (
        get_user_plays(logdata)
        .filter(F.col("length") >= 1)
        .groupBy(*SESSION_KEYS, "ts")
        .agg(duration_seconds.alias("seconds"))
    )
    end_ts = F.least(F.col("ts") + F.col("seconds") * SECOND_MS, F.col("next.ts"))
    edges = interval_edges(
        with_next(plays, SESSION_KEYS, ["ts"]), [], F.col("ts"), end_ts
    )
    return (
        with_running(edges, [], "running", F.sum, F.col("n_starts") - F.col("n_ends"))
        .filter(F.col("n_starts") > 0)
        .groupBy(event_date().alias("play_date"))
        .agg(
            F.sum("n_starts").alias("n_started"),
            F.max("running").alias("peak"),
            arg_max(F.col("ts"), F.col("running")).alias("peak_ts"),
        )
    )


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays, listeners and sessions by period and plan, with subtotals for dashboards."""
    return build_calendar_rollup(read_songplays(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate plays by hour of day and weekday."""
    return pivot_plays_by_hour_and_weekday(read_songplays(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent plays per day, for capacity planning."""
    return compute_daily_peak_concurrency(read_input(spark, data_dir, "logdata"))
