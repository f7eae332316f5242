"""Crash-safe rewrites of table partitions with rows derived from those same partitions."""

import posixpath
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.operators.frames import create_empty_df
from starmart.storage.files import Journal, Location

# Partition path that represents an entire unpartitioned table.
WHOLE_TABLE = "."


class TableRewrite:
    """Run and recover atomic rewrites of the table at ``location``.

    New rows are first written to a ``draft`` directory next to the table. A single journal entry
    then commits them: from that point, readers get the ``pending`` partitions from the draft while
    it is copied into the table. A failure before the commit leaves the table unchanged. After the
    commit, the next writer finishes the copy.
    """

    def __init__(self, spark: SparkSession, location: str):
        parent_dir, table_name = posixpath.split(location.rstrip("/"))
        rewrite_dir = posixpath.join(parent_dir, f"_rewrite_{table_name}")
        self._spark = spark
        self._location = location
        self._journal = Journal(spark, f"{rewrite_dir}/journal")
        self.draft = f"{rewrite_dir}/rows"

    def pending(self) -> list[str]:
        """Return the partition paths, relative to the table, that must be read from the draft."""
        return self._journal.latest().get("parts", [])

    def run(self, rows: DataFrame, levels: Sequence[str], parts: Iterable[str]) -> None:
        """Overwrite partitions ``parts`` with ``rows``, partitioned by the columns ``levels``."""
        self.settle()
        if parts := sorted(parts):
            _overwrite(rows, self.draft, levels, "static")
            self._journal.record(
                parts=parts, levels=list(levels), schema=rows.schema.jsonValue()
            )
            self.settle()

    def settle(self) -> None:
        """Finish applying any committed rewrite, then clear the draft."""
        draft = Location(self._spark, self.draft)
        if entry := self._journal.latest():
            schema = StructType.fromJson(entry["schema"])
            levels = entry["levels"]
            draft_df = self._spark.read.schema(schema).parquet(self.draft)
            _overwrite(draft_df, self._location, levels, "dynamic")
            empty_df = create_empty_df(self._spark, schema).drop(*levels)
            for partition in filter(
                Location(self._spark, self._location).holds, entry["parts"]
            ):
                if not draft.holds(partition):
                    _overwrite(empty_df, f"{self._location}/{partition}", [], "static")
            self._journal.record()
        if set(draft.child_names()) - {"_SUCCESS"}:
            # A partitioned write of an empty DataFrame produces no data files.
            placeholder_df = self._spark.range(0).selectExpr("id", "id AS part")
            _overwrite(placeholder_df, self.draft, ["part"], "static")


def _overwrite(
    rows: DataFrame, location: str, levels: Sequence[str], mode: str
) -> None:
    writer = rows.write.option("partitionOverwriteMode", mode)
    writer.parquet(location, "overwrite", partitionBy=list(levels))
