"""Readers for raw JSON records, with the text in ``body`` and the source file in ``file_path``.

Records are read recursively from a directory, or from an archive: a Parquet table, with a name
ending in ``.parquet``, into which the files were compacted to avoid storing millions of small
objects. Files are read as text rather than with Spark's JSON reader because the loader must
report the file and line number of each rejected record.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starmart.operators.frames import ensure_parallelism
from starmart.operators.joins import lookup_join, null_safe_anti_join
from starmart.schemas import LOG_LINES_SCHEMA, SONG_FILES_SCHEMA
from starmart.sources.folders import FileTree
from starmart.storage.scratch import materialize

# Limits the backlog read per micro-batch, which also bounds reprocessing after a failure.
MICRO_BATCH_BYTES_PER_CORE = 2**30

_FILE_PATH = "_metadata.file_path"
_FILE_MODIFICATION_TIME = "_metadata.file_modification_time"


def is_parquet_source(location: str) -> bool:
    """Return whether a location refers to a Parquet table rather than JSON."""
    return location.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, location: str, exclude_df: DataFrame | None = None
) -> DataFrame:
    """Read one record per line from JSON Lines files, skipping the files in ``exclude_df``.

    The executors find the directories with new files, and Spark indexes only those. With daily or
    monthly directories, the file index does not grow with the log's history.
    """
    if is_parquet_source(location):
        return _exclude_files(
            ensure_parallelism(spark.read.schema(LOG_LINES_SCHEMA).parquet(location)),
            exclude_df,
        )
    paths = [location]
    if exclude_df is not None and (tree := FileTree(spark, location)).is_reachable:
        paths = tree.folders_of(_exclude_files(tree.listing(), exclude_df))
    text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    text_df, exclude_df = _prune_old_files(text_df, paths, exclude_df)
    return _exclude_files(_with_read_order(_to_line_records(text_df)), exclude_df)


def read_files(
    spark: SparkSession, location: str, exclude_df: DataFrame | None = None
) -> DataFrame:
    """Read each file as one possibly multiline record, skipping the files in ``exclude_df``."""
    if is_parquet_source(location):
        records_df = ensure_parallelism(
            spark.read.schema(SONG_FILES_SCHEMA).parquet(location)
        )
    elif (tree := FileTree(spark, location)).is_reachable:
        records_df = tree.read(_exclude_files(tree.listing(), exclude_df))
        exclude_df = None
    else:
        text_df = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
        text_df, exclude_df = _prune_old_files(text_df, [location], exclude_df)
        records_df = text_df.select(_FILE_PATH, F.col("value").alias("body"))
    return _exclude_files(records_df, exclude_df).withColumn(
        "line_no", F.lit(1).cast("bigint")
    )


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age and limits the bytes per trigger."""
    # By default Spark ignores a new file whose timestamp is over a week older than the latest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    max_bytes = spark.sparkContext.defaultParallelism * MICRO_BATCH_BYTES_PER_CORE
    return reader.option("maxBytesPerTrigger", max_bytes)


def stream_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Stream lines from files arriving in a directory. Pass each batch to ``extract_new_lines``."""
    return _to_line_records(
        file_stream(spark).text(directory, lineSep="\n", recursiveFileLookup=True)
    )


def extract_new_lines(batch: DataFrame, exclude_df: DataFrame | None) -> DataFrame:
    """Return the records in a ``stream_lines`` batch, skipping the files in ``exclude_df``."""
    if exclude_df is not None:
        # Few excluded files are in the batch. Materialize them so Spark knows their size and can
        # avoid shuffling the batch's lines.
        exclude_df = materialize(
            batch.select("file_path").distinct().join(exclude_df, "file_path", "semi")
        )
    return _exclude_files(_with_read_order(batch), exclude_df)


def with_line_numbers(records_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per file. The input must contain every record of each file.

    Large files are read in multiple splits. A line number is the position within its split plus
    the line counts of the preceding splits, so no task has to read the whole file. Filters on the
    result are pushed below the join, which makes numbering a few rejected lines cheap.
    """
    if "line_no" in records_df.columns:
        return records_df
    split_keys = ["file_path", "_split_start"]
    cumulative_lines = F.sum("_size").over(
        Window.partitionBy("file_path").orderBy("_split_start")
    )
    offsets_df = (
        records_df.groupBy(*split_keys)
        .agg(F.count("*").alias("_size"), F.max("_serial").alias("_last"))
        .select(*split_keys, (cumulative_lines - F.col("_last")).alias("_shift"))
    )
    line_no = F.col("_serial") + F.col("_shift")
    return (
        lookup_join(records_df, offsets_df, split_keys)
        .withColumn("line_no", line_no)
        .drop("_shift")
    )


def _with_read_order(lines_df: DataFrame) -> DataFrame:
    """Record the read order of the lines before a shuffle can change it."""
    return lines_df.withColumn("_serial", F.monotonically_increasing_id())


def _to_line_records(text_df: DataFrame) -> DataFrame:
    split_start = F.col("_metadata.file_block_start").alias("_split_start")
    return text_df.select(_FILE_PATH, split_start, F.col("value").alias("body"))


def _exclude_files(records_df: DataFrame, exclude_df: DataFrame | None) -> DataFrame:
    return (
        records_df
        if exclude_df is None
        else null_safe_anti_join(records_df, exclude_df, ["file_path"])
    )


def _prune_old_files(
    text_df: DataFrame, paths: list[str], exclude_df: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Prune files older than every non-excluded file so they are never opened.

    Returns the filtered DataFrame and the files that still need to be excluded.
    """
    if exclude_df is None:
        return text_df, None
    files_df = text_df.sparkSession.read.load(
        paths, "binaryFile", recursiveFileLookup=True
    )
    listing_df = files_df.select(
        _FILE_PATH, F.unix_micros(_FILE_MODIFICATION_TIME).alias("modified")
    )
    (min_mtime,) = _exclude_files(listing_df, exclude_df).agg(F.min("modified")).first()
    if min_mtime is None:
        return text_df.filter(F.lit(False)), None
    pruned_df = text_df.filter(
        F.col(_FILE_MODIFICATION_TIME) >= F.timestamp_micros(F.lit(min_mtime))
    )
    recent_files_df = listing_df.filter(F.col("modified") >= min_mtime)
    return pruned_df, materialize(
        recent_files_df.join(exclude_df, "file_path", "left_semi")
    )
