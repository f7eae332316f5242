"""Per-user timelines from the event stream: sessions and plays preceding upgrades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.events import PLAY_PAGE, SUBMIT_UPGRADE_PAGE, is_play
from starmart.functions.fingerprints import FINGERPRINT_SCHEMA, fingerprint
from starmart.functions.times import MINUTE_MS, floor_div
from starmart.operators.activity import get_user_events
from starmart.operators.joins import (
    prefilter_by_key_hash,
    rows_matching,
    null_safe_anti_join,
)
from starmart.sources.inputs import stream_input
from starmart.storage.ledger import LedgerDelta
from starmart.storage.revisions import UpsertTable
from starmart.storage.scratch import materialize, resolve_output_location
from starmart.streaming.job import LedgerJob, include_adjacent_days

SESSION_GAP_MS = 30 * MINUTE_MS
UPGRADE_LOOKBACK_MS = 30 * MINUTE_MS


class UserSessions(LedgerJob):
    """Sessionize each user's events, starting a new session after a gap of over 30 minutes.

    Sessions are split at midnight for storage, so that a late event affects only one day of one
    user. The fragments are merged on read.
    """

    ledger_columns = f"{FINGERPRINT_SCHEMA}, ts bigint, user_id int, is_play boolean"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.daily_visits = UpsertTable(
            spark,
            f"{location}/daily_visits",
            "user_id int, day date, start_ts bigint, end_ts bigint, n_events bigint,"
            " n_plays bigint",
            ["user_id", "day"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_user_events(stream).select(
            *fingerprint(), "ts", "user_id", is_play().alias("is_play")
        )

    def restate(self, delta: LedgerDelta) -> None:
        user_day_key = self.daily_visits.key
        # Events in the same 30-minute bucket always share a session, so pre-aggregating reduces
        # even the most active user to 48 rows per day before sorting.
        buckets = (
            rows_matching(
                self.ledger.read_days(delta.days), delta.rows, delta.size, user_day_key
            )
            .groupBy(*user_day_key, floor_div(F.col("ts"), SESSION_GAP_MS))
            .agg(
                F.min("ts").alias("start_ts"),
                F.max("ts").alias("end_ts"),
                F.count("*").alias("n_events"),
                F.count_if("is_play").alias("n_plays"),
            )
        )
        self.daily_visits.revise(_merge_session_fragments(buckets, user_day_key))

    def result(self) -> DataFrame:
        """Return all sessions, including those still open."""
        return _merge_session_fragments(self.daily_visits.read(), ["user_id"])


def _merge_session_fragments(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge non-overlapping session fragments that are at most ``SESSION_GAP_MS`` apart."""
    window = Window.partitionBy(*keys).orderBy("start_ts")
    exceeds_gap = F.col("start_ts") - F.lag("end_ts").over(window) > SESSION_GAP_MS
    return (
        fragments.withColumn("after_pause", exceeds_gap)
        .withColumn("visit", F.count_if("after_pause").over(window))
        .groupBy(*keys, "visit")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_plays").alias("n_plays"),
        )
        .drop("visit")
    )


class PlaysBeforeUpgrade(LedgerJob):
    """Left join each upgrade to the user's plays in the preceding 30 minutes."""

    ledger_columns = (
        "user_id int, ts bigint, is_play boolean, artist string, song string"
    )

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.links = UpsertTable(
            spark,
            f"{location}/links",
            "user_id int, upgrade_ts bigint, play_ts bigint, artist string, song string",
            ["user_id", "upgrade_ts"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_user_events(
            stream.filter(F.col("page").isin(PLAY_PAGE, SUBMIT_UPGRADE_PAGE))
        ).select(
            "user_id",
            "ts",
            is_play().alias("is_play"),
            *(
                F.when(is_play(), F.col(name)).alias(name)
                for name in ("artist", "song")
            ),
        )

    def restate(self, delta: LedgerDelta) -> None:
        # The lookback window spans at most two 30-minute buckets, which allows equi-joins.
        join_keys = ["user_id", "half_hour"]
        bucket = floor_div(F.col("ts"), UPGRADE_LOOKBACK_MS)

        def with_adjacent_bucket(df: DataFrame, offset: int) -> DataFrame:
            return df.withColumn(
                "half_hour", F.explode(F.array(bucket, bucket + offset))
            )

        # Plays shortly before midnight can match the next day's upgrades.
        days = include_adjacent_days(delta.days, 1) | include_adjacent_days(
            delta.days, -1
        )
        events = self.ledger.read_days(days).withColumn("half_hour", bucket)
        affected_buckets = with_adjacent_bucket(delta.rows, 1)
        affected_upgrades = rows_matching(
            events.filter("NOT is_play"), affected_buckets, 2 * delta.size, join_keys
        )
        upgrades = materialize(
            affected_upgrades.select("user_id", "ts", F.col("ts").alias("upgrade_ts"))
        )
        if not (n_upgrades := upgrades.count()):
            return
        lookback_buckets = with_adjacent_bucket(upgrades, -1).drop("ts")
        matches = materialize(
            prefilter_by_key_hash(
                events.filter("is_play"), lookback_buckets, 2 * n_upgrades, join_keys
            )
            .join(lookback_buckets, join_keys)
            .filter((F.col("upgrade_ts") - F.col("ts")).between(1, UPGRADE_LOOKBACK_MS))
            .select(*self.links.key, F.col("ts").alias("play_ts"), "artist", "song")
        )
        matched_keys = matches.select(*self.links.key).distinct()
        unmatched_upgrades = null_safe_anti_join(
            upgrades.drop("ts"), matched_keys, self.links.key
        )
        self.links.revise(
            matches.unionByName(unmatched_upgrades, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        """Return the stored upgrades with their preceding plays."""
        return self.links.read()


def stream_listening_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the log into sessions with a 30-minute inactivity gap, ignoring logged session ids."""
    job = UserSessions(spark, resolve_output_location(spark, output_dir, "visits"))
    return job.catch_up(stream_input(spark, data_dir, "logdata"))


def stream_plays_before_upgrade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the log, joining each upgrade to the user's plays in the preceding 30 minutes."""
    job = PlaysBeforeUpgrade(
        spark, resolve_output_location(spark, output_dir, "upgrade_plays")
    )
    return job.catch_up(stream_input(spark, data_dir, "logdata"))
