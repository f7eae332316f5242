"""Readers for input tables stored in a data directory as ``<table>.parquet``.

Each table is a single file or a directory of files. For the two staging tables, a warehouse
directory can be used in place of a data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import INPUT_TABLES, STAGING_TABLES
from starmart.settings import RejectPolicy, Settings
from starmart.sources.records import file_stream
from starmart.storage.scratch import resolve_output_location
from starmart.storage.warehouse import Warehouse


def get_input_location(data_dir: str, table: str) -> str:
    """Return the path to an input table's file or directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    warehouse = Warehouse(spark, data_dir)
    if table in STAGING_TABLES and warehouse.exists():
        return warehouse.read(table)
    return spark.read.schema(INPUT_TABLES[table]).parquet(
        get_input_location(data_dir, table)
    )


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    reader = file_stream(spark).schema(INPUT_TABLES[table])
    # File streams require a directory or glob. Using a glob also matches single-file tables.
    return reader.parquet(
        get_input_location(data_dir, f"{{{table}}}"), recursiveFileLookup=True
    )


def read_staging(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the event log and song catalogue staging tables."""
    return read_input(spark, data_dir, "logdata"), read_input(spark, data_dir, "songs")


def build_load_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_reject: RejectPolicy = RejectPolicy.SKIP_RECORD,
) -> Settings:
    """Build settings to load raw JSON from ``data_dir`` into a warehouse in ``output_dir``."""
    return Settings(
        log_data=get_input_location(data_dir, "log_lines"),
        log_path_map=get_input_location(data_dir, "log_jsonpaths"),
        song_data=get_input_location(data_dir, "song_files"),
        warehouse=resolve_output_location(spark, output_dir, "warehouse"),
        on_reject=on_reject,
    )
