"""Checkpoint the batches applied to a table so that incremental loads can resume."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.fingerprints import fingerprint
from starmart.operators.ranking import top_n_per_group
from starmart.storage.files import Journal


class BatchCheckpoint:
    """Tracks the initial load and applied batch checksums for the table at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._journal = Journal(spark, f"{location}/_deliveries")

    def build_once(self, build: Callable[[], None]) -> None:
        """Run the table's initial load unless a previous run completed it."""
        if not self._journal.latest():
            build()
            self._journal.record(applied={})

    def pending(self, batches: DataFrame) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(batch_no, rows)`` for each new or changed batch, in ascending order.

        This includes out-of-order batches and batches that have gained rows. A batch is marked
        as applied when the caller advances the iterator. An interrupted batch is therefore
        yielded again on the next run, so processing must be idempotent.
        """
        applied_checksums = self._journal.latest().get("applied", {})
        for batch_no, checksum in compute_batch_checksums(batches).items():
            if applied_checksums.get(str(batch_no)) != checksum:
                yield batch_no, batches.filter(F.col("batch_no") == batch_no)
                applied_checksums[str(batch_no)] = checksum
                self._journal.record(applied=applied_checksums)


def compute_batch_checksums(batches: DataFrame) -> dict[int, str]:
    """Return a ``<row count>/<hash sum>`` checksum for each batch, ordered by batch number."""
    row_hash, _ = fingerprint(batches.columns)
    hashed = batches.select("batch_no", row_hash).toDF("batch_no", "hash")
    checksum = F.expr("concat_ws('/', count(*), sum(CAST(hash AS decimal(38))))")
    return dict(sorted(hashed.groupBy("batch_no").agg(checksum).collect()))


def get_latest_records(batch: DataFrame, key: str) -> DataFrame:
    """Return the latest record by ``record_id`` for each non-null ``key`` in a catalogue batch."""
    valid_records = batch.filter(F.col(key).isNotNull())
    return top_n_per_group(valid_records, [key], [F.desc("record_id")], 1).drop("rank")
