"""Write the star schema, either as individual tables or as a resumable build of all five."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.events import is_play, user_id
from starmart.functions.times import event_date
from starmart.operators.activity import deduplicate_events, get_plays_without_user
from starmart.operators.frames import run_concurrently, union_all
from starmart.operators.joins import (
    is_small_batch,
    prefilter_by_key_hash,
    rows_matching,
    anti_join_wide_rows,
)
from starmart.plans.star import (
    PLAY_EVENT_KEY,
    RECORDING_KEY,
    build_artist_dimension,
    prepare_catalogue_for_join,
    build_dimensions,
    find_hot_recordings,
    extract_plays,
    match_plays,
    join_plays_to_catalogue,
    select_recordings,
    build_song_dimension,
    songplay_rows,
    time_rows,
    user_rows,
)
from starmart.plans.steps import StepFailedError, step
from starmart.schemas import DIMENSIONS, SONGPLAY_ID, SONGPLAY_VALUES, STAR_TABLES
from starmart.sources.inputs import read_input, read_staging
from starmart.storage.fact_table import FactTable, get_output_fact_table
from starmart.storage.scratch import materialize, resolve_output_location
from starmart.storage.tables import Table, count_rows_per_day
from starmart.storage.warehouse import Warehouse


def write_fact(fact: FactTable, logdata: DataFrame, songs: DataFrame) -> None:
    """Overwrite the fact table with the log's plays, storing those without a user separately."""
    build_rows = partial(
        songplay_rows, logdata, songs, by_time=True, broadcast_hits=True
    )
    run_concurrently(
        fact.spark,
        lambda: fact.replace(build_rows(), by_time=True),
        lambda: fact.set_aside.replace(
            deduplicate_events(get_plays_without_user(logdata))
        ),
    )


def extend_fact(fact: FactTable, events: DataFrame, songs: DataFrame) -> None:
    """Idempotently append the plays in ``events`` that are missing from the fact table.

    Only the stored days covered by the events are read, even for late-arriving events. For a
    small batch, neither those days nor the catalogue are shuffled.
    """
    metrics = F.count("*"), F.count_if(F.isnull(user_id())), F.min("ts"), F.max("ts")
    daily_stats = events.filter(is_play()).groupBy(event_date()).agg(*metrics).collect()
    if not daily_stats:
        return
    days, *counts, min_timestamps, max_timestamps = zip(*daily_stats, strict=True)
    n_plays, n_without_user = map(sum, counts)

    fact.settle()
    plays = extract_plays(events)
    if is_small_batch(n_plays):
        catalogue = prefilter_by_key_hash(
            select_recordings(songs), plays, n_plays, RECORDING_KEY
        ).distinct()
        hot_recordings = None
    else:
        catalogue = prepare_catalogue_for_join(songs)
        hot_recordings = find_hot_recordings(plays, songs)
    existing = prefilter_by_key_hash(
        fact.read_days(days), plays, n_plays, PLAY_EVENT_KEY
    )
    new_rows = anti_join_wide_rows(
        join_plays_to_catalogue(plays, catalogue, hot_recordings),
        existing,
        PLAY_EVENT_KEY,
    )
    writes = [partial(fact.add_plays, new_rows, days, by_time=True)]
    if n_without_user:
        without_user = deduplicate_events(get_plays_without_user(events))
        in_time_range = F.col("ts").between(min(min_timestamps), max(max_timestamps))
        writes.append(
            partial(
                fact.set_aside.append_missing,
                without_user,
                n_without_user,
                in_time_range,
            )
        )
    run_concurrently(fact.spark, *writes)


def rematch_affected_plays(
    fact: FactTable, affected: DataFrame, logdata: DataFrame, songs: DataFrame
) -> DataFrame:
    """Recompute the fact rows for the event keys of ``affected`` from the log and catalogue.

    All plays with an affected key are rematched, because several can map to one fact row.
    Returns the deleted rows (with their ids) and the inserted rows (with null ids).
    """
    fact.settle()
    event_keys = materialize(affected.select(*PLAY_EVENT_KEY).distinct())
    daily_counts = count_rows_per_day(event_keys, fact.day)
    existing, plays = (
        rows_matching(df, event_keys, sum(daily_counts.values()), PLAY_EVENT_KEY)
        for df in (fact.read_days(daily_counts), extract_plays(logdata))
    )
    changes = materialize(
        existing.unionByName(
            match_plays(plays, prepare_catalogue_for_join(songs)),
            allowMissingColumns=True,
        )
        .groupBy(*SONGPLAY_VALUES)
        .agg(F.max(SONGPLAY_ID).alias(SONGPLAY_ID), F.count("*").alias("copies"))
        .filter(F.col("copies") == 1)
        .drop("copies")
    )
    is_existing = F.col(SONGPLAY_ID).isNotNull()
    fact.correct_plays(
        deleted=changes.filter(is_existing), inserted=changes.filter(~is_existing)
    )
    return changes


def check_primary_key(songplays: DataFrame) -> None:
    """Raise if the fact table has duplicate ids. Required columns are validated on write.

    Ids form long contiguous ranges, so bitmaps give an exact distinct count at about one bit per row.
    """
    bitmap = F.bitmap_construct_agg(F.bitmap_bit_position(SONGPLAY_ID))
    duplicate_count = F.count("*") - F.bitmap_count(bitmap)
    buckets = songplays.groupBy(F.bitmap_bucket_number(SONGPLAY_ID)).agg(
        duplicate_count.alias("surplus")
    )
    (n_duplicates,) = buckets.agg(F.sum("surplus")).first()
    if n_duplicates:
        raise ValueError(f"{n_duplicates} rows repeat the {SONGPLAY_ID} of another")


def build_star(
    warehouse: Warehouse,
    logdata: DataFrame,
    songs: DataFrame,
    *,
    one_at_a_time: bool = False,
    approve: Callable[[str, Table], None] | None = None,
) -> None:
    """Write a new star schema alongside the published one, and publish it once complete.

    Completed tables are recorded in the warehouse. Rerunning with the same input after a failure
    skips them and overwrites any partial output from the unfinished steps.

    Args:
        one_at_a_time: Write the tables sequentially instead of concurrently.
        approve: Extra validation callback for each written table. Raising fails the table's step.
    """
    star = warehouse.begin_build()
    dimensions = build_dimensions(logdata, songs)

    def build_table(name: str) -> None:
        with step(f"build {name}"):
            if name in dimensions:
                star.tables[name].replace(dimensions[name])
            else:
                write_fact(star.fact, logdata, songs)
                check_primary_key(star.fact.read())
            if approve:
                approve(name, star.tables[name])
            warehouse.finish_table(name)

    finished = warehouse.status().finished
    pending = [name for name in STAR_TABLES if name not in finished]
    if one_at_a_time:
        for name in pending:
            build_table(name)
    else:
        run_concurrently(
            warehouse.spark, *(partial(build_table, name) for name in pending)
        )
    with step("publish"):
        warehouse.publish()


def count_nulls(table_name: str, df: DataFrame) -> DataFrame:
    """Return the row count and null count for each column of a table."""
    null_counts = [
        F.count_if(F.col(column).isNull()).alias(column) for column in df.columns
    ]
    return (
        df.agg(F.count("*").alias("n_rows"), *null_counts)
        .unpivot("n_rows", df.columns, "column_name", "n_nulls")
        .select(
            F.lit(table_name).alias("table_name"), "column_name", "n_rows", "n_nulls"
        )
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the star schema, and return row and null counts for the written tables."""
    warehouse = Warehouse(
        spark, resolve_output_location(spark, output_dir, "warehouse")
    )
    build_star(warehouse, *read_staging(spark, data_dir))
    return union_all(count_nulls(name, warehouse.read(name)) for name in STAR_TABLES)


class _SimulatedFailure(Exception):
    """A failure injected to exercise build recovery."""


def refresh_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_in: str = "song",
) -> DataFrame:
    """Inject a failure into one build step, resume, and report which attempt wrote each table."""
    location = resolve_output_location(spark, output_dir, "warehouse")
    logdata, songs = read_staging(spark, data_dir)

    def inject_failure(name: str, _: Table) -> None:
        if name == stop_in:
            raise _SimulatedFailure("stopped on purpose by the restart drill")

    try:
        build_star(
            Warehouse(spark, location),
            logdata,
            songs,
            one_at_a_time=True,
            approve=inject_failure,
        )
    except StepFailedError as error:
        if not isinstance(error.__cause__, _SimulatedFailure):
            raise

    warehouse = Warehouse(spark, location)
    build_star(warehouse, logdata, songs)
    attempt_by_table = warehouse.status().built_by
    return union_all(
        warehouse.read(name).select(
            F.lit(step_no).alias("step_no"),
            F.lit(name).alias("table_name"),
            F.lit(attempt_by_table[name]).alias("attempt"),
            F.count("*").alias("n_rows"),
        )
        for step_no, name in enumerate(STAR_TABLES, start=1)
    )


def fact_songplays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the fact table of user plays with their matched song ids."""
    fact = get_output_fact_table(spark, output_dir)
    write_fact(fact, *read_staging(spark, data_dir))
    return fact.read()


def dim_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the user dimension, with a row for each subscription level a user has had."""
    return _write_dimension(
        "users", user_rows(read_input(spark, data_dir, "logdata")), output_dir
    )


def dim_song(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the song dimension."""
    return _write_dimension(
        "song", build_song_dimension(read_input(spark, data_dir, "songs")), output_dir
    )


def dim_artist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the artist dimension."""
    return _write_dimension(
        "artist",
        build_artist_dimension(read_input(spark, data_dir, "songs")),
        output_dir,
    )


def dim_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the time dimension, with calendar attributes for each second in the log."""
    return _write_dimension(
        "time", time_rows(read_input(spark, data_dir, "logdata")), output_dir
    )


def _write_dimension(name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    spark = df.sparkSession
    table = Table(
        spark, resolve_output_location(spark, output_dir, name), DIMENSIONS[name]
    )
    table.replace(df)
    return table.read()
