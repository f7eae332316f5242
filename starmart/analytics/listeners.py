"""Listener engagement, retention and demographic reports.

The log is first reduced to one row per user and day or week. Windows over a user's days, or over
all days, are therefore bounded by the date range regardless of the user's event volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import arg_max, sum_or_zero
from starmart.functions.events import PAID
from starmart.functions.times import event_date, week_start
from starmart.operators.activity import get_user_events, get_user_plays
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_n_per_group
from starmart.plans.star import read_songplays, read_star_schema
from starmart.sources.inputs import read_input
from starmart.storage.scratch import materialize

# Rolling window lengths, in days, for daily, weekly and monthly active users.
ACTIVE_USER_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 28}


def _get_distinct_user_days(events: DataFrame) -> DataFrame:
    return events.select("user_id", event_date().alias("event_date")).distinct()


def count_active_users(logdata: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts for each day with activity.

    Each visit contributes +1 to a metric on the visit date, and -1 at the user's next visit or
    when the window expires, whichever comes first. The metrics are running sums of these deltas.
    """
    day = F.col("event_date")
    user_window = Window.partitionBy("user_id").orderBy(day)
    visits = (
        _get_distinct_user_days(get_user_events(logdata))
        .select(
            day,
            F.lead(day).over(user_window).alias("next_date"),
            F.lag(day).over(user_window).isNull().alias("is_first"),
        )
        .groupBy(day, "next_date")
        .agg(F.count("*").alias("n_users"), F.count_if("is_first").alias("n_new"))
    )

    def build_change(kind: str, change_date: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), change_date.alias("event_date"))

    def count_users(kind: str, count_col: str = "n_users") -> Column:
        return sum_or_zero(F.when(F.col("kind") == kind, F.col(count_col)))

    exits = [
        build_change(metric, F.least("next_date", F.date_add(day, window_days)))
        for metric, window_days in ACTIVE_USER_WINDOW_DAYS.items()
    ]
    daily_deltas = (
        visits.select(
            "n_users", "n_new", F.inline(F.array(build_change("entry", day), *exits))
        )
        .groupBy(day)
        .agg(
            *(
                (count_users("entry") - count_users(name)).alias(name)
                for name in ACTIVE_USER_WINDOW_DAYS
            ),
            count_users("entry", "n_new").alias("n_new"),
        )
    )
    return (
        daily_deltas.withColumns(
            {
                name: F.sum(name).over(Window.orderBy(day))
                for name in ACTIVE_USER_WINDOW_DAYS
            }
        )
        .filter(F.col("dau") > 0)
        .withColumn("stickiness", F.col("dau") / F.col("mau"))
    )


def compute_cohort_retention(logdata: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first play."""
    user_weeks = (
        get_user_plays(logdata)
        .select("user_id", week_start(event_date()).alias("week"))
        .distinct()
    )
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    # All of a cohort's users are active in its first week, so the maximum count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def find_longest_streaks(logdata: DataFrame) -> DataFrame:
    """Return each user's active day count, streak count and longest streak.

    A streak is a run of consecutive days with a play. Ties are broken by earliest start date.
    """
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    user_window = Window.partitionBy("user_id")
    streaks = (
        _get_distinct_user_days(get_user_plays(logdata))
        .withColumn("streak", F.date_sub("event_date", row_number))
        .groupBy("user_id", "streak")
        .agg(F.count("*").alias("days"), F.min("event_date").alias("start"))
        .withColumn("n_days", F.sum("days").over(user_window))
        .withColumn("n_streaks", F.count("*").over(user_window))
    )
    streak_days = F.col("days").cast("int")
    return top_n_per_group(streaks, ["user_id"], [F.desc("days"), "start"], 1).select(
        "user_id",
        F.col("n_days").cast("int"),
        F.col("n_streaks").cast("int"),
        streak_days.alias("longest_days"),
        F.col("start").alias("longest_start"),
        F.date_add("start", streak_days - 1).alias("longest_end"),
    )


def build_listening_profiles(songplays: DataFrame) -> DataFrame:
    """Compute each user's play, song and artist counts, top artist and hour, and paid share."""
    dimensions = {
        "song": F.col("sp_song_id"),
        "artist": F.col("sp_artist_id"),
        "hour": F.hour("sp_start_time"),
    }
    counts = (
        songplays.withColumns(
            {"user_id": F.col("sp_user_id").cast("int"), **dimensions}
        )
        .groupingSets(
            [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            F.count("*").alias("plays"),
            F.count_if(F.col("sp_level") == PAID).alias("paid"),
        )
    )

    def get_metric(dimension: str, metric: str = "plays") -> Column:
        return F.when(F.col(dimension).isNotNull(), F.col(metric))

    return counts.groupBy("user_id").agg(
        F.sum(get_metric("hour")).alias("n_plays"),
        F.count("song").alias("n_songs"),
        F.count("artist").alias("n_artists"),
        arg_max(F.col("artist"), F.col("plays")).alias("top_artist_id"),
        F.coalesce(F.max(get_metric("artist")), F.lit(0)).alias("top_artist_plays"),
        arg_max(F.col("hour"), F.col("plays")).alias("top_hour"),
        (F.sum(get_metric("hour", "paid")) / F.sum(get_metric("hour"))).alias(
            "paid_share"
        ),
    )


def count_plays_by_demographic(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Count plays and users per gender and plan, joining the user dimension on user and plan.

    ``n_joined`` includes join fan-out: each play counts once per name recorded for its user.
    """
    play_counts = songplays.groupBy(
        F.col("sp_user_id").cast("int").alias("user_id"),
        F.col("sp_level").alias("level"),
    ).agg(F.count("*").alias("plays"))
    name_counts = users.groupBy("user_id", "level", "gender").agg(
        F.count("*").alias("names")
    )
    return (
        play_counts.join(name_counts, ["user_id", "level"])
        .groupBy("gender", "level")
        .agg(
            F.sum(F.col("plays") * F.col("names")).alias("n_joined"),
            F.sum("plays").alias("n_plays"),
            F.count("*").alias("n_users"),
        )
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, weekly and monthly active users, with new users and stickiness (DAU/MAU)."""
    return count_active_users(read_input(spark, data_dir, "logdata"))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly retention for listeners grouped by the week of their first play."""
    return compute_cohort_retention(read_input(spark, data_dir, "logdata"))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listener's longest streak of consecutive days with a play."""
    return find_longest_streaks(read_input(spark, data_dir, "logdata"))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's listening habits."""
    return build_listening_profiles(read_songplays(spark, data_dir))


def plays_by_gender_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays by listener gender and plan."""
    return count_plays_by_demographic(
        **read_star_schema(spark, data_dir, "songplays", "users")
    )


def count_plays_by_device(songplays: DataFrame) -> DataFrame:
    """Count plays, users and sessions by plan and by the OS and device in the user agent.

    For example, ``Abc/1.2 (DefOS 9; phone) Ghi/3`` parses to OS ``DefOS`` and device ``phone``.
    """
    platform = F.regexp_extract("sp_user_agent", r"\(([^)]*)\)", 1)
    os_part, device_part = (
        F.trim(F.split_part(platform, F.lit(";"), F.lit(n))) for n in (1, 2)
    )
    dimensions = {
        "level": F.col("sp_level"),
        "os": F.nullif(F.substring_index(os_part, " ", 1), F.lit("")),
        "device": F.nullif(device_part, F.lit("")),
    }
    counts = materialize(
        songplays.withColumns(dimensions)
        .groupBy(*dimensions, "sp_user_id")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("sp_session_id").alias("sessions"),
        )
        .groupBy(*dimensions)
        .agg(F.sum("plays"), F.count("*"), F.sum("sessions"))
        .toDF(*dimensions, "n_plays", "n_users", "n_sessions")
    )
    level_totals = counts.groupBy("level").agg(F.sum("n_plays").alias("all_plays"))
    share = (F.col("n_plays") / F.col("all_plays")).alias("share")
    return lookup_join(counts, level_totals, ["level"]).select(*counts.columns, share)


def plays_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays by plan, operating system and device."""
    return count_plays_by_device(read_songplays(spark, data_dir, omit=["sp_location"]))
