"""Storage and surrogate key generation for the songplays fact table."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.times import play_date
from starmart.operators.joins import BloomFilter
from starmart.schemas import LOGDATA_SCHEMA, SONGPLAY_ID, SONGPLAYS_SCHEMA
from starmart.storage.files import Journal
from starmart.storage.scratch import resolve_output_location
from starmart.storage.tables import DailyTable, Table

_MISSING_USER_SUFFIX = "_without_user"


class FactTable(DailyTable):
    """Song plays partitioned by day. Rows without an ID get one greater than all existing IDs.

    IDs are unique but not consecutive, since each write task uses its own range. Play events
    without a user cannot become fact rows and are stored in ``set_aside``.

    Rows are shuffled by day unless ``by_time`` indicates they are already partitioned by time.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, SONGPLAYS_SCHEMA, play_date())
        self.set_aside = Table(
            spark, f"{location}{_MISSING_USER_SUFFIX}", LOGDATA_SCHEMA
        )
        self._journal = Journal(spark, f"{location}/_journal")
        self._ids_above = 0
        self._by_time = False

    def replace(self, df: DataFrame, by_time: bool = False) -> None:
        """Overwrite the table with ``df``, restarting generated IDs at 1."""
        self._ids_above = 0
        with self._arranged(by_time):
            super().replace(df)

    def add_plays(
        self, df: DataFrame, days: Collection[date], by_time: bool = False
    ) -> None:
        """Append rows, all of which must fall within ``days``."""
        self._open_id_range()
        with self._arranged(by_time):
            self.append(df)
        self._close_id_range(days)

    def correct_plays(self, deleted: DataFrame, inserted: DataFrame) -> None:
        """Apply deletes and inserts by rewriting the affected partitions, preserving other IDs."""
        days = self.days_of(deleted.unionByName(inserted, allowMissingColumns=True))
        existing_df = self.read_days(days)
        bloom_filter = BloomFilter(deleted, [SONGPLAY_ID])
        false_positives_df = bloom_filter.possible(existing_df).join(
            deleted, SONGPLAY_ID, "left_anti"
        )
        retained_df = bloom_filter.impossible(existing_df).unionByName(
            false_positives_df
        )
        self.rewrite_days(
            retained_df.unionByName(inserted, allowMissingColumns=True), days
        )

    def rewrite_days(
        self, df: DataFrame, days: Collection[date], by_time: bool = False
    ) -> None:
        """Overwrite daily partitions with rows derived from them. Deleted IDs are never reused."""
        if days:
            self._open_id_range()
            with self._arranged(by_time):
                super().rewrite_days(df, days)
            self._close_id_range(days)

    def last_id(self) -> int:
        """Return the highest ID assigned so far, or 0 if there is none.

        The value is journaled after every change, so the table is scanned only after a full
        overwrite or an incomplete write.
        """
        entry = self._journal.latest()
        if entry.get("last_id") is not None:
            return entry["last_id"]
        return max(entry.get("at_least", 0), _get_max_id(self.read()))

    @contextmanager
    def _arranged(self, by_time: bool) -> Iterator[None]:
        self._by_time = by_time
        try:
            yield
        finally:
            self._by_time = False

    def _open_id_range(self) -> None:
        self._ids_above = self.last_id()
        self._journal.record(at_least=self._ids_above)

    def _close_id_range(self, days: Collection[date]) -> None:
        inserted_df = self.read_days(days).filter(F.col(SONGPLAY_ID) > self._ids_above)
        self._journal.record(last_id=max(self._ids_above, _get_max_id(inserted_df)))

    def _by_day(self, df: DataFrame) -> DataFrame:
        # Generate IDs in the write task. If a shuffle followed, a task retry could assign the
        # same ID to two different rows.
        row_id = generate_surrogate_key(self._ids_above)
        if SONGPLAY_ID in df.columns:
            row_id = F.coalesce(SONGPLAY_ID, row_id)
        partitioned_df = (
            df.withColumn("utc_day", self.day) if self._by_time else super()._by_day(df)
        )
        sorted_df = partitioned_df.sortWithinPartitions("utc_day", "sp_start_time")
        return sorted_df.withColumn(SONGPLAY_ID, row_id)


def get_output_fact_table(spark: SparkSession, output_dir: str | None) -> FactTable:
    """Return a job's fact table in ``output_dir``, or in scratch storage if none is given."""
    if output_dir is not None:
        resolve_output_location(spark, output_dir, f"songplays{_MISSING_USER_SUFFIX}")
    return FactTable(spark, resolve_output_location(spark, output_dir, "songplays"))


def generate_surrogate_key(above: int) -> Column:
    """Generate a unique ID greater than ``above`` for each row, without a shuffle."""
    return F.monotonically_increasing_id() + (above + 1)


def _get_max_id(df: DataFrame) -> int:
    return df.agg(F.max(SONGPLAY_ID)).first()[0] or 0
