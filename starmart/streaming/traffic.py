"""Hourly traffic and trending songs, updated whenever late events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_or_zero
from starmart.functions.events import is_play, user_id
from starmart.functions.fingerprints import FINGERPRINT_SCHEMA, fingerprint
from starmart.functions.times import (
    HOUR_MS,
    HOUR_SECONDS,
    SECOND_MS,
    event_hour_start,
    event_second,
    floor_div,
    from_epoch_seconds,
    is_in_dates,
)
from starmart.operators.joins import rows_matching
from starmart.operators.ranking import top_n_per_group
from starmart.sources.inputs import stream_input
from starmart.storage.ledger import LedgerDelta, Ledger
from starmart.storage.scratch import resolve_output_location
from starmart.storage.tables import DailySummary
from starmart.streaming.job import LedgerJob, include_adjacent_days

FIRST_ERROR_STATUS = 400
QUARTER_HOUR_SECONDS = 900
_COUNT_COLUMNS = ["n_events", "n_plays", "n_errors", "n_users"]


class HourlyTraffic(LedgerJob):
    """Count deduplicated events, plays, errors and exact distinct users per hour and plan.

    Totals are updated incrementally: each batch adds its new events and any users not yet seen
    for that hour and plan. Earlier events are never recounted.
    """

    ledger_columns = (
        f"{FINGERPRINT_SCHEMA}, ts bigint, level string, user_id int, is_play boolean,"
        " is_error boolean"
    )

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.visitors = Ledger(
            spark, f"{location}/users", "ts bigint, level string, user_id int"
        )
        self.totals = DailySummary(
            spark,
            f"{location}/totals",
            "hour_start timestamp_ntz, level string, n_events bigint, n_plays bigint,"
            " n_errors bigint, n_users bigint, last_batch bigint",
            F.col("hour_start").cast("date"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *fingerprint(),
            "ts",
            "level",
            user_id().alias("user_id"),
            is_play().alias("is_play"),
            (F.col("status") >= FIRST_ERROR_STATUS).alias("is_error"),
        )

    def restate(self, delta: LedgerDelta) -> None:
        self.totals.settle()
        stored_totals = self.totals.read_days(delta.days)
        if not stored_totals.filter(F.col("last_batch") == delta.batch_no).isEmpty():
            return
        hour_ts = (floor_div(event_second(), HOUR_SECONDS) * HOUR_MS).alias("ts")
        active_users = delta.rows.select(hour_ts, "level", "user_id").dropna(
            subset="user_id"
        )
        group_keys = [event_hour_start().alias("hour_start"), "level"]
        new_users = self.visitors.admit(active_users, delta.batch_no).rows
        events = delta.rows.select(
            *group_keys,
            F.lit(1).alias("n_events"),
            F.col("is_play").cast("int").alias("n_plays"),
            F.col("is_error").cast("int").alias("n_errors"),
            F.col("batch_no").alias("last_batch"),
        )
        sums = [sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS]
        totals = (
            stored_totals.unionByName(events, allowMissingColumns=True)
            .unionByName(
                new_users.select(*group_keys, F.lit(1).alias("n_users")),
                allowMissingColumns=True,
            )
            .groupBy("hour_start", "level")
            .agg(*sums, F.max("last_batch").alias("last_batch"))
        )
        self.totals.rewrite_days(totals, delta.days)

    def result(self) -> DataFrame:
        """Return the stored hourly totals."""
        return self.totals.read().drop("last_batch")


class TrendingSongs(LedgerJob):
    """Rank the top songs by deduplicated plays in one-hour windows sliding every 15 minutes.

    Counts only increase, so a song can enter a window's top N only through a new play in that
    window. Only those songs are recounted, then ranked together with the stored top N.
    """

    ledger_columns = f"{FINGERPRINT_SCHEMA}, ts bigint, artist string, song string"

    def __init__(self, spark: SparkSession, location: str, size: int = 5):
        super().__init__(spark, location)
        self.size = size
        self.charts = DailySummary(
            spark,
            f"{location}/charts",
            "window_start timestamp_ntz, rank int, artist string, song string, n_plays bigint",
            F.col("window_start").cast("date"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        named_plays = stream.filter(is_play()).dropna(subset=["artist", "song"])
        return named_plays.select(*fingerprint(), "ts", "artist", "song")

    def restate(self, delta: LedgerDelta) -> None:
        def explode_quarters(
            df: DataFrame, min_offset: int, max_offset: int
        ) -> DataFrame:
            quarters = F.sequence(
                F.col("quarter") + min_offset, F.col("quarter") + max_offset
            )
            return df.withColumn("quarter", F.explode(quarters))

        # A day's last windows extend into the next day.
        chart_days = include_adjacent_days(delta.days, -1)
        join_keys = ["quarter", "artist", "song"]
        quarter = floor_div(F.col("ts"), QUARTER_HOUR_SECONDS * SECOND_MS)
        new_plays, stored_plays = (
            df.withColumn("quarter", quarter).select(*join_keys)
            for df in (
                delta.rows,
                self.ledger.read_days(
                    include_adjacent_days(delta.days, 1) | chart_days
                ),
            )
        )
        nearby_plays = rows_matching(
            stored_plays, explode_quarters(new_plays, -3, 3), 7 * delta.size, join_keys
        )
        window_start = from_epoch_seconds(F.col("quarter") * QUARTER_HOUR_SECONDS)
        play_counts = (
            explode_quarters(nearby_plays, -3, 0)
            .groupBy(window_start.alias("window_start"), "artist", "song")
            .agg(F.count("*").alias("n_plays"))
            .filter(is_in_dates(self.charts.day, chart_days))
        )
        self.charts.settle()
        candidates = (
            play_counts.unionByName(self.charts.read_days(chart_days).drop("rank"))
            .groupBy("window_start", "artist", "song")
            .agg(F.max("n_plays").alias("n_plays"))
        )
        order = [F.desc("n_plays"), "artist", "song"]
        charts = top_n_per_group(candidates, ["window_start"], order, self.size)
        self.charts.rewrite_days(charts, chart_days)

    def result(self) -> DataFrame:
        """Return the stored top songs for each window."""
        return self.charts.read()


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream new log batches into a table of hourly traffic per plan."""
    job = HourlyTraffic(
        spark, resolve_output_location(spark, output_dir, "hourly_traffic")
    )
    return job.catch_up(stream_input(spark, data_dir, "log_batches"))


def stream_trending_songs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream new log batches into the top five songs per one-hour window (15-minute slide)."""
    job = TrendingSongs(
        spark, resolve_output_location(spark, output_dir, "trending_songs")
    )
    return job.catch_up(stream_input(spark, data_dir, "log_batches"))
