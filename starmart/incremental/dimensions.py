"""Merge incremental batches into the user, song and artist dimensions.

Each merge takes existing rows and a batch and returns the replacement rows. Only keys present in
the batch are merged and written. The user merge is independent of batch order. The song and
artist merges are order-dependent, so they retain their inputs and replay them for the affected
keys when a batch arrives late, arrives in parts or is redelivered.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.incremental.deliveries import BatchCheckpoint, get_latest_records
from starmart.operators.activity import get_user_events
from starmart.operators.joins import lookup_join, rows_matching
from starmart.operators.ranking import top_n_per_group
from starmart.plans.star import build_artist_dimension, build_song_dimension
from starmart.schemas import SONG_BATCHES_SCHEMA
from starmart.sources.inputs import read_input
from starmart.storage.files import Journal
from starmart.storage.revisions import UpsertTable
from starmart.storage.scratch import materialize, resolve_output_location
from starmart.storage.tables import LoadPartitionedTable, Table

CURRENT_USERS_SCHEMA = (
    "user_id int, first_name string, last_name string, gender string, level string,"
    " first_ts bigint, last_ts bigint"
)
MERGED_SONGS_SCHEMA = (
    "song_id string, title string, artists_id string, year int, duration double, action string,"
    " batch_no int"
)
ARTIST_HISTORY_SCHEMA = (
    "artist_id string, version int, name string, location string, latitude double,"
    " longitude double, from_batch int, to_batch int, is_current boolean"
)
ARTIST_ATTRIBUTE_COLUMNS = ["name", "location", "latitude", "longitude"]


def build_current_users(events: DataFrame) -> DataFrame:
    """Return one row per user with the attributes from their latest event."""
    return _get_latest_profiles(_build_user_profiles(events))


def upsert_users(table: UpsertTable, events: DataFrame) -> None:
    """Update existing users and insert new ones. A late event does not overwrite a newer one."""
    profiles = materialize(_build_user_profiles(events))
    existing_users = table.read_groups(profiles, profiles.count())
    table.revise(_get_latest_profiles(existing_users.unionByName(profiles)))


def _build_user_profiles(events: DataFrame) -> DataFrame:
    """Return the first and last event time for each combination of user and attributes."""
    name_columns = F.col("firstname").alias("first_name"), F.col("lastname").alias(
        "last_name"
    )
    return (
        get_user_events(events)
        .groupBy("user_id", *name_columns, "gender", "level")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def _get_latest_profiles(profiles: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_ts", "level", "first_name", "last_name", "gender"))
    return (
        profiles.groupBy("user_id")
        .agg(F.min("first_ts").alias("first_ts"), latest.alias("latest"))
        .select("user_id", "first_ts", "latest.*")
        .select(*profiles.columns)
    )


def build_initial_songs(songs: DataFrame) -> DataFrame:
    """Build the initial song dimension, before any batch is merged."""
    return build_song_dimension(songs).withColumns(
        {"action": F.lit("kept"), "batch_no": _null_batch_no()}
    )


def merge_songs(dimension: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert the batch's latest record for each song ID, replacing all existing rows for that ID.

    ``action`` is ``updated`` if the ID was in the initial dimension and ``inserted`` otherwise.
    """
    updates = get_latest_records(batch, "song_id").withColumnRenamed(
        "artist_id", "artists_id"
    )
    incoming_ids = updates.select("song_id")
    matched = lookup_join(dimension, incoming_ids, ["song_id"], "left_semi")
    updated_ids = (
        matched.filter(F.col("action") != "inserted")
        .select("song_id", F.lit("updated").alias("action"))
        .distinct()
    )
    upserts = updates.join(updated_ids, "song_id", "left").fillna("inserted", "action")
    unchanged = lookup_join(dimension, incoming_ids, ["song_id"], "left_anti")
    return unchanged.unionByName(upserts.select(*dimension.columns))


def build_initial_artist_versions(songs: DataFrame) -> DataFrame:
    """Build version 1 of each artist from the catalogue row whose attributes sort first."""
    order_by = [F.asc_nulls_last(column) for column in ARTIST_ATTRIBUTE_COLUMNS]
    artists = top_n_per_group(
        build_artist_dimension(songs).dropna(subset="artist_id"),
        ["artist_id"],
        order_by,
        1,
    )
    return _build_current_versions(artists, F.lit(1), _null_batch_no())


def merge_artist_versions(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a version for each new or changed artist and close the previous one (SCD Type 2)."""
    updates = get_latest_records(batch, "artist_id").select(
        "artist_id",
        "batch_no",
        *(
            F.col(f"artist_{column}").alias(column)
            for column in ARTIST_ATTRIBUTE_COLUMNS
        ),
    )
    attributes = F.struct(*ARTIST_ATTRIBUTE_COLUMNS)
    current = history.filter("is_current").select(
        "artist_id", "version", attributes.alias("was")
    )
    changed = updates.join(current, "artist_id", "left").filter(
        ~attributes.eqNullSafe(F.col("was"))
    )
    new_versions = _build_current_versions(
        changed, F.coalesce("version", F.lit(0)) + 1, F.col("batch_no")
    )
    existing_versions = (
        history.join(changed.select("artist_id", "batch_no"), "artist_id", "left")
        .withColumn("to_batch", F.coalesce("to_batch", "batch_no"))
        .withColumn("is_current", F.col("to_batch").isNull())
        .drop("batch_no")
    )
    return existing_versions.unionByName(new_versions)


def _build_current_versions(
    artists: DataFrame, version: Column, from_batch: Column
) -> DataFrame:
    return artists.select(
        "artist_id",
        version.alias("version"),
        *ARTIST_ATTRIBUTE_COLUMNS,
        from_batch.alias("from_batch"),
        _null_batch_no().alias("to_batch"),
        F.lit(True).alias("is_current"),
    )


def _null_batch_no() -> Column:
    return F.lit(None).cast("int")


def merge_batches_in_order(
    table: UpsertTable,
    initial_rows: DataFrame,
    batches: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Merge catalogue batches into a table seeded with ``initial_rows`` and return its contents.

    The result is equivalent to merging in ``batch_no`` order, regardless of arrival order.
    """
    spark = initial_rows.sparkSession
    base_snapshot = Table(spark, f"{table.location}/origin", initial_rows.schema)
    batch_archive = LoadPartitionedTable(
        spark, f"{table.location}/received", batches.schema
    )
    journal = Journal(spark, f"{batch_archive.location}/_journal")

    def initialize_table() -> None:
        base_snapshot.replace(initial_rows)
        table.revise(base_snapshot.read())

    checkpoint = BatchCheckpoint(spark, table.location)
    checkpoint.build_once(initialize_table)
    for batch_no, batch in checkpoint.pending(batches):
        seen_batch_nos = journal.latest().get("numbers", [])
        batch_nos = sorted({*seen_batch_nos, batch_no})
        journal.record(numbers=batch_nos)
        batch_archive.load(batch_no).append(batch)
        updates = batch_archive.load(batch_no).read().dropna(subset=table.key)
        n_updates = updates.count()
        if all(seen_no < batch_no for seen_no in seen_batch_nos):
            merged = merge_fn(
                materialize(table.read_groups(updates, n_updates)), updates
            )
        else:
            filter_affected = partial(
                rows_matching, batch=updates, n_batch_rows=n_updates, columns=table.key
            )
            merged = filter_affected(base_snapshot.read())
            for replay_no in batch_nos:
                merged = materialize(
                    merge_fn(
                        merged, filter_affected(batch_archive.load(replay_no).read())
                    )
                )
        table.revise(merged)
    return table.read()


def users_current_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert log batches into a table with one current row per user."""
    location = resolve_output_location(spark, output_dir, "current_users")
    table = UpsertTable(spark, location, CURRENT_USERS_SCHEMA, ["user_id"])
    checkpoint = BatchCheckpoint(spark, table.location)
    logdata = read_input(spark, data_dir, "logdata")
    checkpoint.build_once(lambda: table.revise(build_current_users(logdata)))
    for _, events in checkpoint.pending(read_input(spark, data_dir, "log_batches")):
        upsert_users(table, events)
    return table.read()


def song_dimension_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge catalogue batches into the song dimension, quarantining records without a song ID."""
    batches = read_input(spark, data_dir, "song_batches")
    quarantine = Table(
        spark,
        resolve_output_location(spark, output_dir, "songs_without_id"),
        SONG_BATCHES_SCHEMA,
    )
    null_id_records = batches.filter(F.col("song_id").isNull())
    quarantine.append_missing(null_id_records, null_id_records.count())
    location = resolve_output_location(spark, output_dir, "merged_songs")
    return merge_batches_in_order(
        UpsertTable(spark, location, MERGED_SONGS_SCHEMA, ["song_id"]),
        build_initial_songs(read_input(spark, data_dir, "songs")),
        batches,
        merge_songs,
    )


def artist_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 artist dimension that tracks name and location changes."""
    location = resolve_output_location(spark, output_dir, "artist_versions")
    return merge_batches_in_order(
        UpsertTable(spark, location, ARTIST_HISTORY_SCHEMA, ["artist_id"]),
        build_initial_artist_versions(read_input(spark, data_dir, "songs")),
        read_input(spark, data_dir, "song_batches"),
        merge_artist_versions,
    )
