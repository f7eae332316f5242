"""Hourly counts finalized by a watermark, for consumers that cannot accept restatements."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_or_zero
from starmart.functions.times import (
    HOUR_MS,
    SECOND_MS,
    event_hour_start,
    floor_div,
    from_epoch_seconds,
)
from starmart.operators.frames import run_concurrently
from starmart.schemas import LOG_BATCHES_SCHEMA
from starmart.sources.inputs import stream_input
from starmart.storage.files import Journal
from starmart.storage.scratch import resolve_output_location
from starmart.storage.tables import LoadPartitionedTable
from starmart.streaming.job import StreamJob

_HOURLY_COUNTS_SCHEMA = "hour_start timestamp_ntz, n_on_time bigint"


@dataclass(frozen=True)
class _WatermarkState:
    """The last write's load number and micro-batch id, the latest delivery, and two watermarks.

    ``finished_ts`` is the maximum ``ts`` across completed deliveries, and ``greatest_ts`` is the
    maximum across all deliveries.
    """

    step: int = 0
    batch_id: int | None = None
    batch_no: int | None = None
    finished_ts: int | None = None
    greatest_ts: int | None = None


class LateEventRouter(StreamJob):
    """Count events per hour and route those arriving after the grace period to a side table.

    An hourly window closes when a completed delivery has a ``ts`` at least ``grace_ms`` past the
    window's end. Spark's built-in watermark would drop late events, so the job tracks its own.

    A delivery may span many micro-batches, and a micro-batch may contain several deliveries. A
    delivery is complete once one with a higher ``batch_no`` begins or ``finish_delivery`` is
    called. Any of its rows that arrive after that use the same watermark as the latest delivery.
    """

    def __init__(
        self, spark: SparkSession, location: str, grace_ms: int = 24 * HOUR_MS
    ):
        super().__init__(spark, location)
        self.grace_ms = grace_ms
        self.closed_hours = LoadPartitionedTable(
            spark, f"{location}/closed_hours", _HOURLY_COUNTS_SCHEMA
        )
        self.late_rows = LoadPartitionedTable(
            spark, f"{location}/late_rows", LOG_BATCHES_SCHEMA
        )
        self._open_hours = LoadPartitionedTable(
            spark, f"{location}/open_hours", _HOURLY_COUNTS_SCHEMA
        )
        self._journal = Journal(spark, f"{location}/_journal")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state = self._state()
        deliveries = sorted(batch.groupBy("batch_no").agg(F.max("ts")).collect())
        if not deliveries or state.batch_id == batch_id:
            return
        watermarks = {}
        for batch_no, max_ts in deliveries:
            if state.batch_no is None or batch_no > state.batch_no:
                state = replace(state, batch_no=batch_no, finished_ts=state.greatest_ts)
            watermarks[batch_no] = state.finished_ts
            if state.greatest_ts is None or max_ts > state.greatest_ts:
                state = replace(state, greatest_ts=max_ts)
        watermark_map = F.map_from_arrays(
            F.lit(list(watermarks)), F.lit(list(watermarks.values()))
        )
        self._route(
            batch, watermark_map[F.col("batch_no")], replace(state, batch_id=batch_id)
        )

    def finish_delivery(self) -> None:
        """Mark the latest delivery complete, advancing the watermark and closing expired windows."""
        state = self._state()
        if state.finished_ts != state.greatest_ts:
            new_state = replace(state, finished_ts=state.greatest_ts)
            self._route(self.late_rows.read_some([]), F.lit(None), new_state)

    def result(self) -> DataFrame:
        """Return each hour's on-time and late counts and closed status as of the latest delivery."""
        state = self._state()
        late_df = self.late_rows.read_loads(state.step).select(
            event_hour_start().alias("hour_start"), F.lit(1).alias("n_late")
        )
        return (
            self.closed_hours.read_loads(state.step)
            .unionByName(self._open_hours.read_some([state.step]))
            .unionByName(late_df, allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                sum_or_zero("n_on_time").alias("n_on_time"),
                sum_or_zero("n_late").alias("n_late"),
            )
            .withColumn("closed", self._is_closed(F.lit(state.greatest_ts)))
        )

    def _route(
        self, batch: DataFrame, watermark: Column, state: _WatermarkState
    ) -> None:
        """Write events that are late per ``watermark``, and the closed and open window counts."""
        events_df = batch.withColumn("hour_start", event_hour_start())
        is_late = self._is_closed(watermark)
        is_closed = self._is_closed(F.lit(state.finished_ts))
        counts_df = (
            events_df.filter(~is_late)
            .select("hour_start", F.lit(1).alias("n_on_time"))
            .unionByName(self._open_hours.read_some([state.step]))
            .groupBy("hour_start")
            .agg(F.sum("n_on_time").alias("n_on_time"))
        )
        load_no = state.step + 1
        run_concurrently(
            self.spark,
            lambda: self.late_rows.load(load_no).replace(
                events_df.filter(is_late).hint("rebalance")
            ),
            lambda: self.closed_hours.load(load_no).replace(
                counts_df.filter(is_closed)
            ),
            lambda: self._open_hours.load(load_no).replace(
                counts_df.filter(~is_closed)
            ),
        )
        self._journal.record(**asdict(replace(state, step=load_no)))

    def _state(self) -> _WatermarkState:
        return _WatermarkState(**self._journal.latest())

    def _is_closed(self, watermark: Column) -> Column:
        last_closed_start = floor_div(
            watermark.cast("bigint") - self.grace_ms - HOUR_MS, SECOND_MS
        )
        return (
            F.col("hour_start") <= from_epoch_seconds(last_closed_start)
        ).eqNullSafe(True)


def stream_late_event_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    finished: bool = False,
) -> DataFrame:
    """Stream new log deliveries in order, finalizing hourly counts after a 24-hour grace period."""
    job = LateEventRouter(
        spark, resolve_output_location(spark, output_dir, "late_event_routing")
    )
    job.start(stream_input(spark, data_dir, "log_batches")).awaitTermination()
    # Without a persistent output directory, no later run can add rows to the last delivery.
    if finished or output_dir is None:
        job.finish_delivery()
    return job.result()
