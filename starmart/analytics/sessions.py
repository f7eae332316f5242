"""Session reports: summaries, page transitions, skip rates and shared account detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import arg_max, sum_or_zero
from starmart.functions.events import is_play, user_id
from starmart.functions.times import SECOND_MS
from starmart.operators.activity import (
    SESSION_KEYS,
    deduplicate_events,
    get_user_events,
    get_user_plays,
)
from starmart.operators.joins import lookup_join
from starmart.operators.sequences import interval_edges, with_next, with_running
from starmart.sources.inputs import read_input


def summarize_sessions(logdata: DataFrame) -> DataFrame:
    """Compute each session's time range, event and play counts, song time and entry/exit pages."""
    return (
        deduplicate_events(
            get_user_events(logdata), [*SESSION_KEYS, "ts", "page", "length"]
        )
        .groupBy("user_id", F.col("sessionid").alias("session_id"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_events"),
            F.count_if(is_play()).alias("n_plays"),
            sum_or_zero(F.when(is_play(), F.col("length"))).alias("song_seconds"),
            F.min(F.struct("ts", "page"))["page"].alias("entry_page"),
            F.min(F.struct(F.bitwise_not("ts"), "page"))["page"].alias("exit_page"),
        )
    )


def count_page_transitions(logdata: DataFrame) -> DataFrame:
    """Count page-to-page transitions within sessions. A null ``to_page`` marks a session's end."""
    page_views = deduplicate_events(
        get_user_events(logdata), [*SESSION_KEYS, "ts", "iteminsession", "page"]
    )
    transitions = with_next(
        page_views,
        SESSION_KEYS,
        ["page"],
        then_by=[F.asc_nulls_last("iteminsession"), F.asc("page")],
    )
    counts = transitions.groupBy(
        F.col("page").alias("from_page"), F.col("next.page").alias("to_page")
    ).agg(F.count("*").alias("n"))
    total_outgoing = F.sum("n").over(Window.partitionBy("from_page"))
    return counts.withColumn("probability", F.col("n") / total_outgoing)


def compute_skip_rates(logdata: DataFrame) -> DataFrame:
    """Compute the skip rate for each song.

    A play is skipped if the session's next play starts before its halfway point. Only plays with
    a positive length and a later play in the session count towards the rate.
    """
    plays = (
        get_user_plays(logdata)
        .select(*SESSION_KEYS, "ts", "artist", "song", "length")
        .distinct()
    )
    plays_with_next_ts = with_running(
        plays,
        SESSION_KEYS,
        "next_ts",
        F.min,
        F.col("ts"),
        backwards=True,
        inclusive=False,
    )
    is_eligible = F.col("next_ts").isNotNull() & (F.col("length") > 0)
    is_skipped = (F.col("next_ts") - F.col("ts")) / SECOND_MS < F.col("length") / 2
    return (
        plays_with_next_ts.dropna(subset=["artist", "song"])
        .groupBy("artist", "song")
        .agg(
            F.count("*").alias("n_plays"),
            F.count_if(is_eligible).alias("n_judged"),
            F.count_if(is_eligible & is_skipped).alias("n_skipped"),
        )
        .withColumn("skip_rate", F.try_divide("n_skipped", "n_judged"))
    )


def find_session_overlaps(logdata: DataFrame) -> DataFrame:
    """Find users with concurrent sessions, with their overlap count and peak concurrency.

    A session spans its first to its last event, inclusive. It has no overlap if it is the only
    open session at its start and the user's next session, if any, starts strictly after its end.
    """
    user_keys = ["user_id"]
    intervals = (
        get_user_events(logdata)
        .groupBy(*SESSION_KEYS)
        .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    )
    n_starts = F.col("n_starts")
    n_ends = F.col("n_ends")
    edges = interval_edges(intervals, user_keys, F.col("start_ts"), F.col("end_ts"))
    edges = with_running(edges, user_keys, "left_open", F.sum, n_starts - n_ends)
    n_open = F.col("left_open") + n_ends
    has_no_overlap = (n_open == 1) & ((n_ends == 1) | (F.col("next.n_starts") == 0))
    return (
        with_next(edges, user_keys, ["n_starts"])
        .filter(n_starts > 0)
        .groupBy(*user_keys)
        .agg(
            F.sum(n_starts).alias("n_sessions"),
            (F.sum(n_starts) - F.count_if(has_no_overlap)).alias("n_overlapping"),
            F.max(n_open).alias("max_open"),
            arg_max(F.col("ts"), n_open).alias("max_open_ts"),
        )
        .filter(F.col("max_open") > 1)
    )


def attribute_anonymous_events(logdata: DataFrame) -> DataFrame:
    """Attribute each anonymous event to the next identified user with the same session ID."""
    anonymous_page = F.when(F.isnull("user_id"), F.col("page"))
    events = logdata.withColumn("user_id", user_id())
    anonymous_session_ids = (
        events.filter(F.isnull("user_id")).select("sessionid").distinct()
    )
    session_events = (
        lookup_join(events, anonymous_session_ids, ["sessionid"], "left_semi")
        .groupBy("sessionid", "ts", anonymous_page.alias("page"))
        .agg(F.min("user_id").alias("user_id"))
    )
    user_event = F.when(F.col("user_id").isNotNull(), F.struct("ts", "user_id"))
    return (
        with_running(
            session_events,
            ["sessionid"],
            "next_seen",
            F.min,
            user_event,
            backwards=True,
        )
        .filter(F.col("page").isNotNull())
        .select(
            F.col("sessionid").alias("session_id"),
            "ts",
            "page",
            "next_seen.user_id",
            (F.col("next_seen.ts") - F.col("ts")).alias("wait_ms"),
        )
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user session."""
    return summarize_sessions(read_input(spark, data_dir, "logdata"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how users navigate between pages and where sessions end."""
    return count_page_transitions(read_input(spark, data_dir, "logdata"))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often listeners skip each song."""
    return compute_skip_rates(read_input(spark, data_dir, "logdata"))


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shared accounts from concurrent sessions."""
    return find_session_overlaps(read_input(spark, data_dir, "logdata"))


def visitor_event_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute logged-out events to the user who next appears in the same session."""
    return attribute_anonymous_events(read_input(spark, data_dir, "logdata"))
