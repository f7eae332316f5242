"""Schema evolution for the staged log in a warehouse that already holds data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starmart.functions.aggregates import sum_or_zero
from starmart.operators.frames import run_concurrently, ensure_parallelism
from starmart.operators.joins import lookup_join, null_safe_anti_join
from starmart.plans.questions import count_table_rows
from starmart.plans.refresh import extend, open_warehouse, rebuild
from starmart.plans.staging import (
    validate_log_lines,
    get_committed_files,
    stage_new_files,
    write_load,
)
from starmart.plans.steps import step
from starmart.schemas import (
    LOG_LINES_SCHEMA,
    LOGDATA_SCHEMA,
    STAGING_TABLES,
    DIM_USERS_SCHEMA,
    get_byte_limit,
    is_required,
    text,
)
from starmart.settings import Settings
from starmart.sources.inputs import build_load_settings, read_input
from starmart.sources.path_map import parse_path, read_path_map
from starmart.sources.validation import (
    REJECT_REASONS,
    is_accepted,
    get_rejected_records,
)
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Warehouse

APP_VERSION = text("appversion", 12)
APP_VERSION_PATH = "$['appVersion']"


def add_log_column(warehouse: Warehouse, column: StructField, json_path: str) -> None:
    """Add an optional column to the staged log, populated from ``json_path`` by later loads.

    No data files are rewritten: the column is null for existing rows. Adding it again is a no-op.
    """
    schema = warehouse.staging("logdata").schema
    paths = warehouse.status().added_paths
    if column in schema.fields and paths.get(column.name) == json_path:
        return
    if column.name.lower() in map(str.lower, schema.names):
        raise ValueError(
            f"the staged log already has another column named {column.name}"
        )
    if (
        is_required(column)
        or not column.name.isidentifier()
        or not parse_path(json_path)
    ):
        raise ValueError(
            "a new column must be optional, with a plain name and a usable path"
        )
    warehouse.change_log_schema(
        StructType([*schema, column]), paths | {column.name: json_path}
    )


def widen_log_column(warehouse: Warehouse, name: str, max_bytes: int) -> None:
    """Increase the byte limit of a text column in the staged log."""
    schema = warehouse.staging("logdata").schema
    if not 0 < (get_byte_limit(schema[name]) or 0) <= max_bytes:
        raise ValueError(f"{name} has no limit that {max_bytes} bytes would widen")
    widened_field = text(name, max_bytes, is_required(schema[name]))
    new_schema = StructType(
        [widened_field if field.name == name else field for field in schema]
    )
    if new_schema != schema:
        warehouse.change_log_schema(new_schema, warehouse.status().added_paths)


def replay_quarantine(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Revalidate quarantined log lines against the current schema and load those that now pass.

    A single load commits both the recovered lines and a new quarantine of the remaining ones, so
    lines move between the two tables atomically. Lines from files that were rejected entirely stay
    quarantined, because the next load retries those files. Returns before and after row counts for
    the tables that can change.
    """
    spark = warehouse.spark
    counts_before = materialize(_get_replay_counts(warehouse, "n_before"))
    with step("replay quarantine"):
        quarantined = warehouse.read_rejects("logdata")
        rejected_files = (
            warehouse.read_loaded_files("logdata")
            .filter("NOT committed")
            .select("file_path")
        )
        previous_result = F.struct(
            F.col("reason").alias("outcome"), "column_name"
        ).alias("earlier_verdict")
        lines = null_safe_anti_join(quarantined, rejected_files, ["file_path"]).select(
            *LOG_LINES_SCHEMA.names, previous_result
        )
        paths = read_path_map(spark, settings.log_path_map, LOGDATA_SCHEMA)
        validated = materialize(validate_log_lines(warehouse, lines, paths))
        if not validated.filter(
            "earlier_verdict != struct(outcome, column_name)"
        ).isEmpty():
            load_no = warehouse.begin_load("logdata")
            recovered = validated.filter(is_accepted())
            pending_retry = lookup_join(
                quarantined, rejected_files, ["file_path"], "left_semi"
            )
            rejected = get_rejected_records(validated, "logdata").unionByName(
                pending_retry
            )
            run_concurrently(
                spark,
                lambda: warehouse.staging("logdata").load(load_no).replace(recovered),
                lambda: warehouse.rejects("logdata").load(load_no).replace(rejected),
            )
            warehouse.complete_loads("logdata", log_quarantine_from=load_no)
    extend(warehouse)

    reasons = spark.range(1).select(
        F.lit("quarantine").alias("table_name"),
        F.explode(F.lit(REJECT_REASONS)).alias("reason"),
    )
    return (
        reasons.unionByName(counts_before, allowMissingColumns=True)
        .unionByName(_get_replay_counts(warehouse, "n_after"), allowMissingColumns=True)
        .groupBy("table_name", "reason")
        .agg(
            sum_or_zero("n_before").alias("n_before"),
            sum_or_zero("n_after").alias("n_after"),
        )
    )


def _get_replay_counts(warehouse: Warehouse, count_col: str) -> DataFrame:
    tables = {
        name: warehouse.read(name) for name in ("logdata", "songplays", "users", "time")
    }
    rejects = warehouse.read_rejects("logdata").withColumn(
        "table_name", F.lit("quarantine")
    )
    reject_counts = rejects.groupBy("table_name", "reason").agg(F.count("*").alias("n"))
    counts = count_table_rows(tables).unionByName(
        reject_counts, allowMissingColumns=True
    )
    return counts.withColumnRenamed("n", count_col)


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Widen the staged ``lastname`` to the user dimension's limit, then replay the quarantine."""
    settings = build_load_settings(spark, data_dir, output_dir)
    warehouse = open_warehouse(spark, settings)
    if not warehouse.status().release:
        stage_new_files(warehouse, settings, *STAGING_TABLES)
        rebuild(warehouse)
    widen_log_column(
        warehouse, "lastname", get_byte_limit(DIM_USERS_SCHEMA["last_name"])
    )
    return replay_quarantine(warehouse, settings)


def staging_schema_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    change_after: int = 3,
) -> DataFrame:
    """Stage the first batches of a rollout, add the app version column, then stage the rest."""
    settings = build_load_settings(spark, data_dir, output_dir)
    warehouse = open_warehouse(spark, settings)
    paths = read_path_map(spark, settings.log_path_map, LOGDATA_SCHEMA)
    rollout = ensure_parallelism(read_input(spark, data_dir, "log_rollout"))
    # Read once up front, because a file may span batches before and after the schema change.
    committed_files = get_committed_files(warehouse, "logdata")

    def stage_lines(lines: DataFrame) -> None:
        new_lines = (
            lines
            if committed_files is None
            else null_safe_anti_join(lines, committed_files, ["file_path"])
        )
        with step("stage logdata"):
            validated = validate_log_lines(
                warehouse, new_lines.select(*LOG_LINES_SCHEMA.names), paths
            )
            write_load(warehouse, "logdata", validated, settings.on_reject)
            warehouse.complete_loads("logdata")

    stage_lines(rollout.filter(F.col("batch_no") <= change_after))
    add_log_column(warehouse, APP_VERSION, APP_VERSION_PATH)
    stage_lines(rollout.filter(F.col("batch_no") > change_after))
    return warehouse.read("logdata")
