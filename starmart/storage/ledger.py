"""Ledger of previously seen rows, used to deduplicate events across batches."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from starmart.functions.times import partition_date, is_in_dates, week_start
from starmart.operators.joins import prefilter_by_key_hash, null_safe_anti_join
from starmart.storage.tables import Table, count_rows_per_day


@dataclass(frozen=True)
class LedgerDelta:
    """The ``rows`` that one batch added to the ledger, with their count and affected days."""

    batch_no: int
    rows: DataFrame
    size: int
    days: set[date]


class Ledger(Table):
    """Deduplicated rows, each with the ``day`` of its ``ts`` and the batch it first appeared in.

    Results built from the ledger's deltas stay exact despite late or duplicate events. Retrying a
    failed batch produces the same delta. To detect duplicates, a batch scans the stored rows for
    the days it affects; small batches do this without shuffling those rows.

    The table is partitioned by week. High-volume days get their own files, which reads of other
    days skip using file statistics, while a batch's few late rows from several days can share one.
    """

    partitions = {"utc_week": DateType()}

    def __init__(self, spark: SparkSession, location: str, columns: str):
        super().__init__(spark, location, f"{columns}, day date, batch_no bigint")

    def start_with(self, df: DataFrame) -> None:
        """Overwrite the ledger with the distinct rows of ``df``, using a null batch number."""
        self.replace(df.distinct().withColumn("batch_no", F.lit(None)))

    def admit(self, df: DataFrame, batch_no: int) -> LedgerDelta:
        """Append rows not already stored by this or an earlier batch, and return the batch's delta.

        If batches arrive out of order, a row is stored again under the lower batch number.
        """
        daily_counts = count_rows_per_day(df, partition_date())
        existing_df = self.read_days(daily_counts).filter(
            f"nvl(batch_no <= {batch_no}, true)"
        )
        candidates_df = prefilter_by_key_hash(
            existing_df, df, sum(daily_counts.values()), df.columns
        )
        new_df = null_safe_anti_join(df.distinct(), candidates_df, df.columns)
        self.append(new_df.withColumn("batch_no", F.lit(batch_no)))
        delta_df = self.read_days(daily_counts).filter(F.col("batch_no") == batch_no)
        delta_counts = count_rows_per_day(delta_df, F.col("day"))
        return LedgerDelta(
            batch_no, delta_df, sum(delta_counts.values()), set(delta_counts)
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given days."""
        weeks = {day - timedelta(day.weekday()) for day in days}
        return self._scan_partitions(weeks).filter(is_in_dates(F.col("day"), days))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        rebalanced_df = self._declared(df.withColumn("day", partition_date())).hint(
            "rebalance", "day"
        )
        return rebalanced_df.withColumn(
            "utc_week", week_start(F.col("day"))
        ).write.partitionBy("utc_week")
