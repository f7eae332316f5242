"""Bulk-load raw JSON into the staging tables, quarantining invalid records."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.incremental.deliveries import compute_batch_checksums
from starmart.operators.frames import run_concurrently, union_all
from starmart.operators.joins import null_safe_anti_join
from starmart.plans.steps import step
from starmart.plans.suppression import redact_erased_user_lines, exclude_erased_users
from starmart.schemas import LOGDATA_SCHEMA, SONGS_SCHEMA, STAGING_TABLES
from starmart.settings import RejectPolicy, Settings
from starmart.sources.inputs import build_load_settings
from starmart.sources.path_map import (
    JsonPath,
    parse_path,
    build_default_path_map,
    read_path_map,
)
from starmart.sources.records import read_files, read_lines
from starmart.sources.validation import (
    validate_records,
    is_accepted,
    get_rejected_records,
)
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Warehouse


class LoadAbortedError(ValueError):
    """Raised when a record is rejected under ``RejectPolicy.ABORT``."""


def stage_new_files(warehouse: Warehouse, settings: Settings, *targets: str) -> None:
    """Atomically append source files not yet loaded to the staging tables in ``targets``."""

    def stage_table(target: str) -> None:
        with step(f"stage {target}"):
            validated_df = validate_new_records(warehouse, settings, target)
            write_load(warehouse, target, validated_df, settings.on_reject)

    run_concurrently(
        warehouse.spark, *(partial(stage_table, target) for target in targets)
    )
    warehouse.complete_loads(*targets)


def stage_tables(warehouse: Warehouse, logdata: DataFrame, songs: DataFrame) -> None:
    """Append already typed rows, e.g. from another warehouse, to the staging tables."""

    def stage_table(target: str, df: DataFrame) -> None:
        with step(f"stage {target}"):
            warehouse.staging(target).file_rows(warehouse.begin_load(target), df)

    tables = {"logdata": exclude_erased_users(warehouse, logdata), "songs": songs}
    run_concurrently(
        warehouse.spark, *(partial(stage_table, *table) for table in tables.items())
    )
    warehouse.complete_loads(*tables)


def stage_log_batches(warehouse: Warehouse, log_batches: DataFrame) -> None:
    """Append each batch of typed log rows as a separate load, skipping batches already staged."""
    for batch_no, checksum in compute_batch_checksums(log_batches).items():
        staged_batches = warehouse.status().deliveries
        if str(batch_no) not in staged_batches:
            with step(f"stage delivery {batch_no}"):
                load_no = warehouse.begin_load("logdata")
                batch_df = exclude_erased_users(
                    warehouse, log_batches.filter(F.col("batch_no") == batch_no)
                )
                warehouse.staging("logdata").file_rows(load_no, batch_df)
                batch_metadata = {str(batch_no): {"load_no": load_no, "mark": checksum}}
                warehouse.complete_loads(
                    "logdata", deliveries=staged_batches | batch_metadata
                )
        elif staged_batches[str(batch_no)]["mark"] != checksum:
            raise ValueError(
                f"delivery {batch_no} was staged with other rows; use a new number"
            )


def get_committed_files(warehouse: Warehouse, target: str) -> DataFrame | None:
    """Return the file paths committed to a staging table, or None before its first load."""
    if not warehouse.status().loads[target]:
        return None
    return warehouse.read_loaded_files(target).filter("committed").select("file_path")


def validate_new_records(
    warehouse: Warehouse, settings: Settings, target: str
) -> DataFrame:
    """Read and validate records from source files not yet committed to a staging table."""
    spark = warehouse.spark
    committed_files = get_committed_files(warehouse, target)
    if target == "logdata":
        path_map = read_path_map(spark, settings.log_path_map, LOGDATA_SCHEMA)
        return validate_log_lines(
            warehouse, read_lines(spark, settings.log_data, committed_files), path_map
        )
    return validate_records(
        read_files(spark, settings.song_data, committed_files),
        SONGS_SCHEMA,
        build_default_path_map(SONGS_SCHEMA),
    )


def validate_log_lines(
    warehouse: Warehouse, lines: DataFrame, path_map: Mapping[str, JsonPath]
) -> DataFrame:
    """Validate log lines against the current staging schema.

    ``path_map`` is extended with the JSON paths of columns added by schema evolution. Lines
    belonging to erased users are redacted.
    """
    added_paths = {
        name: parse_path(path) for name, path in warehouse.status().added_paths.items()
    }
    validated_df = validate_records(
        lines, warehouse.staging("logdata").schema, {**path_map, **added_paths}
    )
    return redact_erased_user_lines(warehouse, validated_df)


def write_load(
    warehouse: Warehouse, target: str, validated_df: DataFrame, on_reject: RejectPolicy
) -> None:
    """Write a staging table's next load: accepted records, rejects and a per-file report.

    Nothing is visible until the caller completes the load.
    """
    load_no = warehouse.begin_load(target)
    staging = warehouse.staging(target)
    quarantine = warehouse.rejects(target).load(load_no)
    # SKIP_FILE must validate every line before accepting a file, so materialize to scratch first.
    skip_invalid_files = on_reject == RejectPolicy.SKIP_FILE
    records = (
        materialize(validated_df)
        if skip_invalid_files
        else staging.file_records(load_no, validated_df, is_accepted())
    )
    quarantine.replace(get_rejected_records(records, target).hint("rebalance"))
    rejected_lines = quarantine.read().select("file_path", "line_no")
    if on_reject == RejectPolicy.ABORT and (
        first_reject := rejected_lines.orderBy(*rejected_lines.columns).first()
    ):
        raise LoadAbortedError(
            f"line {first_reject.line_no} of {first_reject.file_path} is rejected; see {quarantine.location}"
        )

    file_report = _build_file_report(records, rejected_lines, skip_invalid_files)
    writes = [partial(warehouse.loaded_files(target).write_load, load_no, file_report)]
    if skip_invalid_files:
        rejected_files = rejected_lines.select("file_path").distinct()
        accepted_df = null_safe_anti_join(
            records.filter(is_accepted()), rejected_files, ["file_path"]
        )
        writes.append(partial(staging.load(load_no).replace, accepted_df))
    run_concurrently(warehouse.spark, *writes)


def _build_file_report(
    records: DataFrame, rejected_lines: DataFrame, skip_invalid_files: bool
) -> DataFrame:
    """Summarize each file in a load with its commit status and line, reject and loaded counts."""
    is_committed = F.count("line_no") == 0 if skip_invalid_files else F.lit(True)
    return (
        records.select("file_path", "outcome")
        .unionByName(rejected_lines, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.count("outcome").alias("n_lines"),
            F.count("line_no").alias("n_rejected"),
            F.min("line_no").alias("first_bad_line"),
            is_committed.alias("committed"),
            F.when(is_committed, F.count_if(is_accepted()))
            .otherwise(0)
            .alias("n_loaded"),
        )
    )


def _prepare_staged_warehouse(
    spark: SparkSession, settings: Settings, *targets: str
) -> Warehouse:
    warehouse = Warehouse(spark, settings.warehouse)
    stage_new_files(warehouse, settings, *targets)
    return warehouse


def stage_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the log's JSON lines using the path map, and return the staging table."""
    settings = build_load_settings(spark, data_dir, output_dir)
    return _prepare_staged_warehouse(spark, settings, "logdata").read("logdata")


def stage_songs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the catalogue's JSON files by key name, and return the staging table."""
    settings = build_load_settings(spark, data_dir, output_dir)
    return _prepare_staged_warehouse(spark, settings, "songs").read("songs")


def load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the log and catalogue, and return quarantined records with their reject reasons."""
    settings = build_load_settings(spark, data_dir, output_dir)
    warehouse = _prepare_staged_warehouse(spark, settings, *STAGING_TABLES)
    return union_all(warehouse.read_rejects(target) for target in STAGING_TABLES)


def strict_log_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only log files with no rejected lines, and report which files were committed."""
    settings = build_load_settings(spark, data_dir, output_dir, RejectPolicy.SKIP_FILE)
    return _prepare_staged_warehouse(spark, settings, "logdata").read_loaded_files(
        "logdata"
    )
