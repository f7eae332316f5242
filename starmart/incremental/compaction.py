"""Compact the small files that batch and streaming loads leave in the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.incremental.facts import append_pending_batches, get_or_create_fact_table
from starmart.sources.inputs import read_input, read_staging
from starmart.storage.scratch import materialize
from starmart.storage.tables import DailyTable

SMALL_FILE_BYTES = 4 * 2**20


def compact_partitions(
    table: DailyTable, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact daily partitions that have multiple files averaging under ``small_file_bytes``.

    Rows and IDs are unchanged. A large partition with only a few small files is skipped because
    the rewrite is not worth the cost. Returns each partition's row count and its file counts
    before and after compaction.
    """
    n_files = F.col("n_files")
    table.settle()
    stats_before = materialize(table.day_sizes())
    fragmented = stats_before.filter(
        (n_files > 1) & (F.col("n_bytes") < n_files * small_file_bytes)
    )
    if days := [day for (day,) in fragmented.select("utc_day").collect()]:
        table.rewrite_days(table.read_days(days), days)
    return (
        stats_before.select("utc_day", n_files.alias("files_before"))
        .join(table.day_sizes(), "utc_day")
        .select("utc_day", "n_rows", "files_before", n_files.alias("files_after"))
    )


def fact_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append pending log batches to the fact table, then compact its small files."""
    logdata, songs = read_staging(spark, data_dir)
    fact = get_or_create_fact_table(logdata, songs, output_dir)
    append_pending_batches(fact, read_input(spark, data_dir, "log_batches"), songs)
    return compact_partitions(fact)
