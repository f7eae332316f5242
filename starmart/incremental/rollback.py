"""Roll back a single log load from the warehouse while preserving later loads."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_or_zero
from starmart.functions.times import event_date, play_date
from starmart.operators.activity import deduplicate_events, get_plays_without_user
from starmart.operators.frames import run_concurrently, union_all
from starmart.operators.joins import prefilter_by_key_hash, null_safe_anti_join
from starmart.plans.build import rematch_affected_plays
from starmart.plans.refresh import extend, rebuild
from starmart.plans.staging import stage_log_batches, stage_tables
from starmart.plans.star import extract_plays, time_rows, user_rows
from starmart.plans.steps import step
from starmart.sources.inputs import read_input, read_staging
from starmart.storage.scratch import materialize, resolve_output_location
from starmart.storage.tables import Table
from starmart.storage.warehouse import Warehouse

# Timestamps truncate toward zero, so events in the same second can be almost two seconds apart.
_SAME_SECOND_MS = 2000


def roll_back_load(warehouse: Warehouse, load_no: int | None) -> DataFrame:
    """Delete a load from the staged log, along with the star schema rows derived only from it.

    The staged load is cleared last, so a rerun can find it and complete an interrupted rollback.
    Rolling back a missing load is a no-op. Returns before and after row counts per table and day.
    """
    counts_before = materialize(_compute_daily_counts(warehouse, "n_before"))
    staging = warehouse.staging("logdata")
    loads = range(1, warehouse.status().loads["logdata"] + 1)
    staging.settle()
    withdrawn = staging.read_some({load_no}.intersection(loads))
    min_ts, max_ts = withdrawn.agg(F.min("ts"), F.max("ts")).first()
    if min_ts is not None:
        with step(f"withdraw load {load_no}"):
            warehouse.discard_unpublished()
            star = warehouse.published_star()
            remaining = staging.read_some(set(loads) - {load_no})
            ts_range = min_ts - _SAME_SECOND_MS, max_ts + _SAME_SECOND_MS
            remaining_in_range = remaining.filter(F.col("ts").between(*ts_range))
            # Update the fact table before the dimensions to preserve referential integrity.
            rematch_affected_plays(
                star.fact,
                extract_plays(withdrawn),
                remaining_in_range,
                warehouse.read("songs"),
            )
            run_concurrently(
                warehouse.spark,
                partial(
                    _delete_derived_rows,
                    star.tables["users"],
                    user_rows,
                    withdrawn,
                    remaining,
                ),
                partial(
                    _delete_derived_rows,
                    star.tables["time"],
                    time_rows,
                    withdrawn,
                    remaining_in_range,
                ),
                partial(
                    _delete_derived_rows,
                    star.fact.set_aside,
                    _get_quarantined_rows,
                    withdrawn,
                    remaining_in_range,
                ),
            )
            staging.rewrite_loads(staging.stored_rows([]), [load_no])
    return (
        counts_before.unionByName(
            _compute_daily_counts(warehouse, "n_after"), allowMissingColumns=True
        )
        .groupBy("table_name", "event_date")
        .agg(
            sum_or_zero("n_before").alias("n_before"),
            (sum_or_zero("n_before") - sum_or_zero("n_after")).alias("n_removed"),
            sum_or_zero("n_after").alias("n_after"),
        )
    )


def _delete_derived_rows(
    table: Table,
    derive: Callable[[DataFrame], DataFrame],
    withdrawn: DataFrame,
    others: DataFrame,
) -> None:
    """Delete rows derived from ``withdrawn`` unless they can also be derived from ``others``."""
    candidates = materialize(derive(withdrawn))
    retained = prefilter_by_key_hash(
        derive(others), candidates, candidates.count(), candidates.columns
    )
    to_delete = materialize(
        null_safe_anti_join(candidates, retained, candidates.columns)
    )
    table.settle()
    if not to_delete.isEmpty():
        table.rewrite(null_safe_anti_join(table.read(), to_delete, candidates.columns))


def _get_quarantined_rows(events: DataFrame) -> DataFrame:
    return deduplicate_events(get_plays_without_user(events))


def _compute_daily_counts(warehouse: Warehouse, count_column: str) -> DataFrame:
    date_exprs = {
        "logdata": event_date(),
        "songplays": play_date(),
        "users": F.lit(None).cast("date"),
        "time": F.col("start_time").cast("date"),
    }
    df = union_all(
        warehouse.read(name).select(
            F.lit(name).alias("table_name"), date_expr.alias("event_date")
        )
        for name, date_expr in date_exprs.items()
    )
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_column))


def delivery_rollback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batch_no: int = 2
) -> DataFrame:
    """Load the log and all its batches, roll back one batch, and count the removed rows."""
    warehouse = Warehouse(
        spark, resolve_output_location(spark, output_dir, "warehouse")
    )
    if not any(warehouse.status().loads.values()):
        stage_tables(warehouse, *read_staging(spark, data_dir))
    stage_log_batches(warehouse, read_input(spark, data_dir, "log_batches"))
    status = warehouse.status()
    if not status.release:
        rebuild(warehouse)
    elif status.built_from != status.loads:
        extend(warehouse)
    batch_metadata = status.deliveries.get(str(batch_no), {})
    return roll_back_load(warehouse, batch_metadata.get("load_no"))
