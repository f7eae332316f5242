"""Incrementally update the fact table for late-arriving events and catalogue records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.incremental.deliveries import BatchCheckpoint
from starmart.operators.joins import rows_matching, null_safe_anti_join
from starmart.plans.build import extend_fact, rematch_affected_plays, write_fact
from starmart.plans.star import RECORDING_KEY, extract_plays, select_recordings
from starmart.schemas import SONGPLAY_ID, SONGPLAY_VALUES
from starmart.sources.inputs import read_input, read_staging
from starmart.storage.fact_table import FactTable, get_output_fact_table
from starmart.storage.files import Journal
from starmart.storage.scratch import materialize


def append_pending_batches(
    fact: FactTable, log_batches: DataFrame, songs: DataFrame
) -> DataFrame:
    """Append pending log batches and return all rows added by any batch, with their ``batch_no``.

    The ID high-water mark is recorded before each batch is written, so rows from an interrupted
    run are also reported.
    """
    journal = Journal(fact.spark, f"{fact.location}/_id_ranges")
    id_ranges = journal.latest().get("ranges", [])

    def start_id_range(batch_no: int | None) -> None:
        last_id = fact.last_id()
        id_ranges[:] = [
            *(entry for entry in id_ranges if entry[0] < last_id),
            (last_id, batch_no),
        ]
        journal.record(ranges=id_ranges)

    for batch_no, events in BatchCheckpoint(fact.spark, fact.location).pending(
        log_batches
    ):
        start_id_range(batch_no)
        extend_fact(fact, events, songs)
        start_id_range(None)

    row_id = F.col(SONGPLAY_ID)
    lower_bounds, batch_nos = map(list, zip(*id_ranges or [(0, None)]))
    n_bounds_below = F.size(F.filter(F.lit(lower_bounds), lambda bound: bound < row_id))
    source_batch = F.get(F.lit(batch_nos).cast("array<int>"), n_bounds_below - 1)
    appended = (
        fact.read()
        .filter(row_id > lower_bounds[0])
        .select(source_batch.alias("batch_no"), "*")
    )
    return appended.dropna(subset="batch_no")


def backfill_fact(
    fact: FactTable, logdata: DataFrame, songs: DataFrame, late_songs: DataFrame
) -> DataFrame:
    """Backfill a fact table built against ``songs`` with the catalogue rows in ``late_songs``.

    Only rows at timestamps where a newly added recording was played can change. Returns the
    deleted and inserted rows.
    """
    new_recordings = null_safe_anti_join(
        select_recordings(late_songs).dropna(subset=RECORDING_KEY).distinct(),
        select_recordings(songs).distinct(),
        [*RECORDING_KEY, "song_id", "artist_id"],
    )
    join_keys = materialize(new_recordings.select(*RECORDING_KEY).distinct())
    affected_plays = rows_matching(
        extract_plays(logdata), join_keys, join_keys.count(), RECORDING_KEY
    )
    catalogue = songs.unionByName(late_songs.select(*songs.columns))
    changes = rematch_affected_plays(fact, affected_plays, logdata, catalogue)
    action = F.when(F.isnull(SONGPLAY_ID), "insert").otherwise("delete")
    return changes.select(action.alias("action"), *SONGPLAY_VALUES)


def get_or_create_fact_table(
    logdata: DataFrame, songs: DataFrame, output_dir: str | None
) -> FactTable:
    """Return the fact table in ``output_dir``, building it first if no previous run has."""
    spark = logdata.sparkSession
    fact = get_output_fact_table(spark, output_dir)
    BatchCheckpoint(spark, fact.location).build_once(
        lambda: write_fact(fact, logdata, songs)
    )
    return fact


def incremental_fact_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fact table, append the daily log batches, and return the rows each batch added."""
    logdata, songs = read_staging(spark, data_dir)
    fact = get_or_create_fact_table(logdata, songs, output_dir)
    return append_pending_batches(
        fact, read_input(spark, data_dir, "log_batches"), songs
    )


def late_catalogue_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fact table, backfill it for late-arriving songs, and return the changes."""
    logdata, songs = read_staging(spark, data_dir)
    fact = get_or_create_fact_table(logdata, songs, output_dir)
    return backfill_fact(
        fact, logdata, songs, read_input(spark, data_dir, "song_batches")
    )
