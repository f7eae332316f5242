"""Measure duplicate events and arrival delays per log batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_or_zero
from starmart.functions.fingerprints import fingerprint
from starmart.functions.times import HOUR_MS, MINUTE_MS, to_epoch_millis
from starmart.operators.joins import lookup_join
from starmart.operators.sequences import with_running
from starmart.sources.inputs import read_input
from starmart.storage.scratch import materialize


def get_first_arrivals(logdata: DataFrame, log_batches: DataFrame) -> DataFrame:
    """Return ``batch_no`` and ``delay_ms`` for the first arrival of each event not in the log."""
    min_ts, max_ts = log_batches.agg(F.min("ts"), F.max("ts")).first()
    existing_events = logdata.filter(F.col("ts").between(F.lit(min_ts), F.lit(max_ts)))
    # Existing log events have a null batch_no, which sorts before every batch.
    first_arrival = F.min(F.struct("batch_no", "received_at"))
    delay_ms = to_epoch_millis(F.col("first.received_at")) - F.col("ts")
    return (
        log_batches.unionByName(existing_events, allowMissingColumns=True)
        .groupBy("ts", *fingerprint())
        .agg(first_arrival.alias("first"))
        .select("first.batch_no", delay_ms.alias("delay_ms"))
        .filter(F.col("batch_no").isNotNull())
    )


def summarize_arrival_delays(
    logdata: DataFrame, log_batches: DataFrame, late_threshold_ms: int = HOUR_MS
) -> DataFrame:
    """Count new, resent and late events per batch, with the exact median, p95 and maximum delay.

    Percentiles are computed from a cumulative count over distinct delays, so no task has to hold
    an entire batch.
    """
    delay_counts = materialize(
        get_first_arrivals(logdata, log_batches).groupBy("batch_no", "delay_ms").count()
    )
    new_event_counts = delay_counts.groupBy("batch_no").agg(
        sum_or_zero("count").alias("n_new"),
        sum_or_zero(
            F.when(F.col("delay_ms") > late_threshold_ms, F.col("count"))
        ).alias("n_late"),
    )
    cumulative_counts = with_running(
        delay_counts,
        ["batch_no"],
        "n_within",
        F.sum,
        F.col("count"),
        along="delay_ms",
        slice_width=MINUTE_MS,
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("n_within") * 100 >= F.col("n_new") * percent
        return F.min(F.when(reaches_percentile, F.col("delay_ms")))

    delay_stats = (
        lookup_join(cumulative_counts, new_event_counts, ["batch_no"])
        .groupBy("batch_no", "n_new", "n_late")
        .agg(
            percentile(50).alias("median_delay_ms"),
            percentile(95).alias("p95_delay_ms"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
    )
    return (
        log_batches.groupBy("batch_no")
        .agg(F.count("*").alias("n_rows"))
        .join(delay_stats, "batch_no", "left")
        .fillna(0, ["n_new", "n_late"])
        .select(
            "batch_no",
            "n_rows",
            "n_new",
            (F.col("n_rows") - F.col("n_new")).alias("n_resent"),
            "n_late",
            "median_delay_ms",
            "p95_delay_ms",
            "max_delay_ms",
        )
    )


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resent and late-arriving events per batch, to help set reload and lateness limits."""
    logdata = read_input(spark, data_dir, "logdata")
    return summarize_arrival_delays(logdata, read_input(spark, data_dir, "log_batches"))
