"""Base classes for the streaming jobs.

Events can arrive weeks late and none may be dropped, so a watermark could never evict anything
from Spark's state store. The jobs keep their state in Parquet tables instead, and each
micro-batch recomputes only the hours, songs or users affected by its new events.
"""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.frames import cached
from starmart.storage.ledger import LedgerDelta, Ledger
from starmart.storage.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``location``.

    A new instance with the same location resumes where the previous one stopped.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        With a ``trigger_interval`` such as "5 minutes", it runs until stopped. Otherwise it
        processes all available data and terminates.
        """

        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(batch, batch_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(process_with_cleanup)
            .option("checkpointLocation", self.progress_folder())
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data available since the last checkpoint, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def progress_folder(self) -> str:
        """Return the streaming query's checkpoint location."""
        return f"{self.location}/_progress"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's filters and projections, so they can be pushed down to the source."""
        return stream_df

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a prepared micro-batch to the tables. The batch is replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far, read from the stored tables."""


class LedgerJob(StreamJob):
    """A job that deduplicates prepared rows into a ledger and recomputes the affected results."""

    ledger_columns: str

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.ledger = Ledger(spark, f"{location}/ledger", self.ledger_columns)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            delta = self.ledger.admit(batch, batch_id)
        if delta.size:
            self.restate(delta)

    @abstractmethod
    def restate(self, delta: LedgerDelta) -> None:
        """Recompute the results affected by the ledger's new rows. Must be idempotent."""


def include_adjacent_days(days: set[date], offset: int) -> set[date]:
    """Return ``days`` plus each next (``offset`` 1) or previous (-1) day, if it is a valid date."""
    ordinals = {day.toordinal() + offset for day in days}
    return days | {
        date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()
    }
