"""Warehouse entry points: reset, incremental load, rebuild and full refresh."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import run_concurrently, union_all
from starmart.plans.build import build_star, extend_fact
from starmart.plans.questions import answer_questions, count_table_rows
from starmart.plans.staging import stage_new_files, stage_tables
from starmart.plans.star import build_dimensions
from starmart.plans.steps import step
from starmart.schemas import STAGING_TABLES, WAREHOUSE_TABLES, is_required
from starmart.settings import Settings
from starmart.sources.inputs import build_load_settings, read_staging
from starmart.storage.files import Location
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Warehouse


def open_warehouse(spark: SparkSession, settings: Settings) -> Warehouse:
    """Open the configured warehouse, raising if its path overlaps a source path.

    With overlapping paths, a reset could delete source files or a load could ingest warehouse files.
    """
    warehouse_path = Location(spark, settings.warehouse).qualified().rstrip("/") + "/"
    for source in (settings.log_data, settings.log_path_map, settings.song_data):
        source_path = Location(spark, source).qualified().rstrip("/") + "/"
        if source_path.startswith(warehouse_path) or warehouse_path.startswith(
            source_path
        ):
            raise ValueError(
                f"the source {source} overlaps the warehouse {settings.warehouse}"
            )
    return Warehouse(spark, settings.warehouse)


def reset(warehouse: Warehouse) -> None:
    """Drop any existing warehouse tables and recreate all seven as empty tables."""
    with step("reset"):
        warehouse.reset()


def reset_and_describe(warehouse: Warehouse) -> DataFrame:
    """Reset the warehouse and list the columns of the resulting empty tables."""
    reset(warehouse)
    return describe_warehouse(warehouse)


def load(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Append new files to staging and incrementally update the star schema.

    Rerunning after a failure at any point completes the load. Returns each table's row count
    before and after.
    """
    counts_before = materialize(
        count_warehouse_rows(warehouse).withColumnRenamed("n", "n_before")
    )
    stage_new_files(warehouse, settings, *STAGING_TABLES)
    extend(warehouse)
    return counts_before.join(count_warehouse_rows(warehouse), "table_name").select(
        "table_name",
        "n_before",
        (F.col("n") - F.col("n_before")).alias("n_added"),
        F.col("n").alias("n_after"),
    )


def extend(warehouse: Warehouse) -> None:
    """Append missing rows to the published star schema from data staged since its last update.

    Existing rows are never modified. New plays are matched against both existing and newly staged
    catalogue entries.
    """
    new_events, new_songs = map(warehouse.read_unbuilt, STAGING_TABLES)
    n_new_rows = sum(
        run_concurrently(warehouse.spark, new_events.count, new_songs.count)
    )
    star = warehouse.published_star()

    def extend_dimension(name: str, df: DataFrame) -> None:
        with step(f"extend {name}"):
            star.dimensions[name].append_missing(df, n_new_rows)

    # Write dimensions first so that readers never see a play whose dimension rows are missing.
    dimensions = build_dimensions(new_events, new_songs).items()
    run_concurrently(
        warehouse.spark, *(partial(extend_dimension, *entry) for entry in dimensions)
    )
    with step("extend songplays"):
        extend_fact(star.fact, new_events, warehouse.read("songs"))
    warehouse.finish_extension()


def rebuild(warehouse: Warehouse) -> None:
    """Rebuild the star schema from the staging tables, or resume an interrupted build."""
    build_star(warehouse, warehouse.read("logdata"), warehouse.read("songs"))


def refresh(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Reset the warehouse, stage all files, build the star schema and report on the result."""
    reset(warehouse)
    stage_new_files(warehouse, settings, *STAGING_TABLES)
    rebuild(warehouse)
    return report(warehouse)


def report(warehouse: Warehouse) -> DataFrame:
    """Return the table row counts (with rank 0) and the answers to the business questions."""
    with step("report"):
        counts = count_warehouse_rows(warehouse).select(
            F.col("table_name").alias("item"),
            F.lit(0).alias("rank"),
            F.lit(None).cast("string").alias("answer"),
            "n",
        )
        answers = answer_questions(
            *map(warehouse.read, ["songplays", "song", "artist"])
        )
        return counts.unionByName(answers.select(*counts.columns))


def count_warehouse_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each of the seven warehouse tables."""
    return count_table_rows({name: warehouse.read(name) for name in WAREHOUSE_TABLES})


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return one row per column in each table's on-disk schema, with the table's row count."""

    def describe_table(name: str) -> DataFrame:
        columns = [
            F.struct(
                F.lit(column_no).alias("column_no"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(is_required(field)).alias("required"),
            )
            for column_no, field in enumerate(
                warehouse.table(name).stored_schema(), start=1
            )
        ]
        count_df = warehouse.read(name).agg(F.count("*").alias("n_rows"))
        return count_df.select(
            F.lit(name).alias("table_name"), F.inline(F.array(columns)), "n_rows"
        )

    tasks = (partial(describe_table, name) for name in WAREHOUSE_TABLES)
    return union_all(run_concurrently(warehouse.spark, *tasks))


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, from raw JSON to row counts and answers to the business questions."""
    settings = build_load_settings(spark, data_dir, output_dir)
    return refresh(open_warehouse(spark, settings), settings)


def load_new_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load raw JSON into a warehouse built from the staged log and catalogue."""
    settings = build_load_settings(spark, data_dir, output_dir)
    warehouse = open_warehouse(spark, settings)
    if not any(warehouse.status().loads.values()):
        stage_tables(warehouse, *read_staging(spark, data_dir))
    if not warehouse.status().release:
        rebuild(warehouse)
    return load(warehouse, settings)
