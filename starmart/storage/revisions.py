"""Tables that write one small partition per batch and use compaction to keep reads cheap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join, rows_matching
from starmart.storage.files import Journal
from starmart.storage.tables import LoadPartitionedTable

FAN_IN = 16


class CompactingTable(LoadPartitionedTable):
    """A load-partitioned table with tiered compaction.

    Every 16th load also writes a compacted copy of the last 16 loads, every 256th of the last 256,
    and so on. Reading n loads then opens at most 15 partitions for each power of 16 up to n.
    """

    def write_load(self, load_no: int, df: DataFrame) -> None:
        """Overwrite a load with ``df`` and compact if due. Loads are numbered from 1."""
        self.load(load_no).replace(df)
        if (span := _get_compaction_span(load_no)) > 1:
            previous_df = self.read_loads(load_no - 1, after=load_no - span)
            compacted_df = self._merge(
                previous_df.unionByName(self.load(load_no).read())
            )
            self._merged().load(load_no).replace(compacted_df.hint("rebalance"))

    def clear_load(self, load_no: int) -> None:
        if self.load(load_no).exists():
            self.write_load(load_no, self.read_some([]))

    def read_loads(self, last: int, after: int = 0) -> DataFrame:
        uncompacted, compacted = [], []
        while last > after:
            is_compacted = (
                1 < _get_compaction_span(last) <= last - after
                and self._merged().load(last).exists()
            )
            (compacted if is_compacted else uncompacted).append(last)
            last -= _get_compaction_span(last) if is_compacted else 1
        return self.read_some(uncompacted).unionByName(
            self._merged().read_some(compacted)
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _merged(self) -> LoadPartitionedTable:
        return LoadPartitionedTable(self.spark, f"{self.location}/_merged", self.schema)


class UpsertTable(CompactingTable):
    """A merge-on-read table grouped by ``key``. Each revision writes only the upserted groups."""

    def __init__(
        self, spark: SparkSession, location: str, columns: str, key: Sequence[str]
    ):
        super().__init__(spark, location, f"{columns}, revision bigint")
        self.key = key
        self._journal = Journal(spark, f"{location}/_journal")

    def revise(self, df: DataFrame) -> None:
        """Atomically upsert ``df``, replacing all stored rows for each key it contains."""
        revision = self._revision() + 1
        self.write_load(revision, df.withColumn("revision", F.lit(revision)))
        self._journal.record(revision=revision)

    def read(self) -> DataFrame:
        """Return the latest rows for every key."""
        return self._merge(self.read_loads(self._revision())).drop("revision")

    def read_groups(self, keys_df: DataFrame, max_keys: int) -> DataFrame:
        """Return the latest rows for each key in ``keys_df``, which has at most ``max_keys`` rows."""
        matched_df = rows_matching(
            self.read_loads(self._revision()), keys_df, max_keys, self.key
        )
        return self._merge(matched_df).drop("revision")

    def _merge(self, df: DataFrame) -> DataFrame:
        # The first revision, often most of the table, replaces nothing and need not be aggregated.
        latest_df = (
            df.filter("revision > 1")
            .groupBy(*self.key)
            .agg(F.max("revision").alias("_last"))
        )
        return (
            lookup_join(df, latest_df, self.key, "left")
            .filter("revision = nvl(_last, 1)")
            .drop("_last")
        )

    def _revision(self) -> int:
        return self._journal.latest().get("revision", 0)


def _get_compaction_span(load_no: int) -> int:
    """Return the largest power of ``FAN_IN`` that divides ``load_no``."""
    span = 1
    while load_no % (span * FAN_IN) == 0:
        span *= FAN_IN
    return span
