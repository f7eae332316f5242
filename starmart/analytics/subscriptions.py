"""Reports on subscription changes between the free and paid plans."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.events import (
    FREE,
    PAID,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_play,
)
from starmart.functions.times import HOUR_MS, SECOND_MS, event_date, floor_div
from starmart.operators.activity import SESSION_KEYS, get_user_events, get_user_plays
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join
from starmart.operators.sequences import as_of, with_next, with_previous, with_running
from starmart.sources.inputs import read_input
from starmart.storage.scratch import materialize, resolve_output_location
from starmart.storage.tables import Table

LEVEL_HISTORY_SCHEMA = (
    "user_id int, version int, level string, valid_from_ts bigint, valid_to_ts bigint,"
    " is_current boolean"
)


def get_levels_by_timestamp(events: DataFrame) -> DataFrame:
    """Return one level per user and timestamp, taking the maximum when events conflict."""
    return events.groupBy("user_id", "ts").agg(F.max("level").alias("level"))


def find_level_change_candidates(events: DataFrame) -> DataFrame:
    """Return each user's first level in each hour and any level changes within that hour.

    The result is a subset of ``get_levels_by_timestamp``. Events are shuffled once, by user and
    hour. An hour with no level change produces a single row.
    """
    partition_keys = ["user_id", "hour"]
    previous_level = F.lag("level").over(
        Window.partitionBy(*partition_keys).orderBy("ts")
    )
    return (
        events.select(
            "user_id", "ts", "level", floor_div(F.col("ts"), HOUR_MS).alias("hour")
        )
        .repartition(*partition_keys)
        .groupBy(*partition_keys, "ts")
        .agg(F.max("level").alias("level"))
        .withColumn("continues", F.col("level").eqNullSafe(previous_level))
        .filter("NOT continues")
        .select("user_id", "ts", "level")
    )


def build_level_history(logdata: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 plan history as versioned intervals without gaps or overlaps."""
    user_keys = ["user_id"]
    candidates = find_level_change_candidates(get_user_events(logdata))
    levels = with_previous(candidates, user_keys, ["level"], slice_width=24 * HOUR_MS)
    period_starts = materialize(
        levels.filter(~F.col("level").eqNullSafe(F.col("previous.level"))).drop(
            "previous"
        )
    )
    versions = with_running(period_starts, user_keys, "version", F.sum, F.lit(1))
    return with_next(versions, user_keys, ["ts"]).select(
        "user_id",
        F.col("version").cast("int"),
        "level",
        F.col("ts").alias("valid_from_ts"),
        F.col("next.ts").alias("valid_to_ts"),
        F.isnull("next").alias("is_current"),
    )


def compute_period_usage(logdata: DataFrame, history: DataFrame) -> DataFrame:
    """Count plays and days with a play for each period from ``build_level_history``.

    Plays are deduplicated by user, session and timestamp, then assigned to the period in effect
    at that time with an as-of join.
    """
    period_keys = ["user_id", "version"]
    plays = get_user_plays(logdata).select(*SESSION_KEYS, "ts").distinct()
    period_starts = history.select(*period_keys, F.col("valid_from_ts").alias("ts"))
    usage = (
        as_of(plays, period_starts, ["user_id"])
        .groupBy(*period_keys)
        .agg(
            F.count("*").alias("n_plays"),
            F.count_distinct(event_date()).alias("n_days"),
        )
    )
    return history.join(usage, period_keys, "left").fillna(0, ["n_plays", "n_days"])


def compute_upgrade_funnel(logdata: DataFrame) -> DataFrame:
    """Compute the ordered funnel: free play, upgrade page view, upgrade submission, paid play."""
    page, level = F.col("page"), F.col("level")
    first_step, *later_steps = [
        is_play() & (level == FREE),
        page == UPGRADE_PAGE,
        page == SUBMIT_UPGRADE_PAGE,
        is_play() & (level == PAID),
    ]
    events = get_user_events(logdata)
    reached_ts = F.min("ts").alias("reached_ts")
    entered_users = events.filter(first_step).groupBy("user_id").agg(reached_ts)
    users_by_step = [
        materialize(entered_users).withColumn("since_ts", F.lit(None).cast("bigint"))
    ]
    for condition in later_steps:
        eligible_users = users_by_step[-1].select(
            "user_id", F.col("reached_ts").alias("since_ts")
        )
        converted_users = (
            lookup_join(events.filter(condition), eligible_users, ["user_id"])
            .filter(F.col("ts") > F.col("since_ts"))
            .groupBy("user_id", "since_ts")
            .agg(reached_ts)
        )
        users_by_step.append(materialize(converted_users))

    mean_wait_seconds = F.avg(F.col("reached_ts") - F.col("since_ts")) / SECOND_MS
    steps = union_all(
        users.select(
            F.lit(step_no).alias("step_no"),
            F.count("*").alias("n_users"),
            mean_wait_seconds.alias("mean_wait_seconds"),
        )
        for step_no, users in enumerate(users_by_step, start=1)
    )
    conversion = F.try_divide(
        "n_users", F.lag("n_users").over(Window.orderBy("step_no"))
    )
    return steps.select(
        "step_no", "n_users", conversion.alias("conversion"), "mean_wait_seconds"
    )


def count_paid_subscribers(logdata: DataFrame) -> DataFrame:
    """Count known and paid users at the end of each day, with subscribers gained and lost.

    Each user's last observed plan is carried forward. Only deltas are summed, so inactive users
    add no rows. Both windows operate at daily grain and are bounded by the date range.
    """
    is_paid_at_day_end = F.max(F.when(F.col("level") == PAID, F.col("ts"))).eqNullSafe(
        F.max("ts")
    )
    previous_paid = F.lag("paid").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    is_paid = F.col("paid")
    was_paid = F.coalesce("paid_before", F.lit(False))
    daily_deltas = (
        get_user_events(logdata)
        .groupBy("user_id", event_date().alias("event_date"))
        .agg(is_paid_at_day_end.alias("paid"))
        .withColumn("paid_before", previous_paid)
        .groupBy("event_date")
        .agg(
            F.count_if(F.isnull("paid_before")).alias("n_new"),
            F.count_if(is_paid & ~was_paid).alias("n_gained"),
            F.count_if(was_paid & ~is_paid).alias("n_lost"),
        )
    )
    cumulative_window = Window.orderBy("event_date")
    return daily_deltas.select(
        "event_date",
        F.sum("n_new").over(cumulative_window).alias("n_known"),
        F.sum(F.col("n_gained") - F.col("n_lost"))
        .over(cumulative_window)
        .alias("n_paid"),
        "n_gained",
        "n_lost",
    )


def user_level_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write each user's plan history as validity intervals."""
    table = Table(
        spark,
        resolve_output_location(spark, output_dir, "user_level_history"),
        LEVEL_HISTORY_SCHEMA,
    )
    table.replace(build_level_history(read_input(spark, data_dir, "logdata")))
    return table.read()


def plan_period_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listening activity per user and plan period."""
    logdata = read_input(spark, data_dir, "logdata")
    return compute_period_usage(logdata, materialize(build_level_history(logdata)))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion from a free play through the upgrade pages to the first paid play."""
    return compute_upgrade_funnel(read_input(spark, data_dir, "logdata"))


def daily_paid_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of users on the paid plan at the end of each day."""
    return count_paid_subscribers(read_input(spark, data_dir, "logdata"))
