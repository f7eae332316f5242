"""Daily traffic totals that are restated when late events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.events import is_play, user_id
from starmart.functions.fingerprints import FINGERPRINT_SCHEMA, fingerprint
from starmart.functions.times import event_date, partition_date
from starmart.incremental.deliveries import BatchCheckpoint
from starmart.sources.inputs import read_input
from starmart.storage.ledger import Ledger
from starmart.storage.scratch import resolve_output_location
from starmart.storage.tables import DailySummary


class DailyTotals:
    """Stored event, play and user counts per day and subscription level, after deduplication."""

    def __init__(self, spark: SparkSession, location: str):
        self._events = Ledger(
            spark,
            f"{location}/events",
            f"{FINGERPRINT_SCHEMA}, ts bigint, level string, user_id int, is_play boolean",
        )
        self.table = DailySummary(
            spark,
            f"{location}/totals",
            "event_date date, level string, n_events bigint, n_plays bigint, n_users bigint,"
            " last_batch int",
            F.col("event_date"),
        )

    def rebuild(self, events: DataFrame) -> None:
        """Rebuild the event ledger and the totals from the full log."""
        self._events.start_with(_select_aggregation_inputs(events))
        self.table.replace(_aggregate_daily_totals(self._events.read()))

    def apply(self, events: DataFrame, batch_no: int) -> None:
        """Recompute totals only for the days that have new events in the batch."""
        inputs = _select_aggregation_inputs(events)
        if affected_days := self._events.admit(inputs, batch_no).days:
            # Attribute each event to its lowest batch number, even if that batch arrived later.
            events = self._events.read_days(affected_days).groupBy(
                *inputs.columns, "day"
            )
            self.table.replace_days(
                _aggregate_daily_totals(events.agg(F.min("batch_no").alias("batch_no")))
            )


def _select_aggregation_inputs(events: DataFrame) -> DataFrame:
    # The ledger clamps out-of-range dates, so fail rather than count an event on the wrong day.
    range_error = F.raise_error("an event's ts lies outside the years 1 to 9999")
    return events.select(
        *fingerprint(),
        F.when(event_date() != partition_date(), range_error)
        .otherwise(F.col("ts"))
        .alias("ts"),
        "level",
        user_id().alias("user_id"),
        is_play().alias("is_play"),
    )


def _aggregate_daily_totals(events: DataFrame) -> DataFrame:
    return events.groupBy(F.col("day").alias("event_date"), "level").agg(
        F.count("*").alias("n_events"),
        F.count_if("is_play").alias("n_plays"),
        F.count_distinct("user_id").alias("n_users"),
        F.max("batch_no").alias("last_batch"),
    )


def daily_totals_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the log's daily totals, restate them for each batch, and return the final table."""
    location = resolve_output_location(spark, output_dir, "daily_totals")
    totals = DailyTotals(spark, location)
    checkpoint = BatchCheckpoint(spark, location)
    checkpoint.build_once(
        lambda: totals.rebuild(read_input(spark, data_dir, "logdata"))
    )
    for batch_no, events in checkpoint.pending(
        read_input(spark, data_dir, "log_batches")
    ):
        totals.apply(events, batch_no)
    return totals.table.read()
