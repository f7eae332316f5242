"""Build the star schema's fact and dimension tables from the staged log and catalogue.

Every table is deduplicated on all columns, so dimension ids are not unique keys: a user has one
row per subscription level, and an artist has one row per spelling of its name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.fingerprints import fingerprint
from starmart.functions.times import calendar_units, event_second, from_epoch_seconds
from starmart.operators.activity import get_user_events, get_user_plays
from starmart.operators.joins import prefilter_by_key_hash
from starmart.operators.ranking import with_row_number
from starmart.schemas import SONGPLAY_ID, SONGPLAY_VALUES, STAR_TABLES
from starmart.sources.inputs import read_staging
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Warehouse

# Join key for a recording in the log. A title alone is ambiguous, since many songs share one.
RECORDING_KEY = ["song", "artist", "length"]
# Nearly unique key for a play event. Few fact rows share all three values.
PLAY_EVENT_KEY = ["sp_start_time", "sp_user_id", "sp_session_id"]
# These columns account for two thirds of a fact row's size, and few reports need them.
LONG_TEXT_COLUMNS = ("sp_location", "sp_user_agent")
# Broadcast thresholds for the catalogue: row count and total text size in bytes.
MAX_BROADCAST_SONGS = 500_000
MAX_BROADCAST_TEXT = 64 << 20


def select_recordings(songs: DataFrame) -> DataFrame:
    """Select the catalogue's ids, with title, artist and duration renamed to match the log."""
    return songs.select(
        F.col("title").alias("song"),
        F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"),
        "song_id",
        "artist_id",
    )


def prepare_catalogue_for_join(songs: DataFrame) -> DataFrame:
    """Deduplicate the catalogue's recordings, adding a broadcast hint if it is small enough."""
    catalogue = select_recordings(songs)
    return (
        F.broadcast(catalogue.distinct())
        if _is_broadcastable(catalogue)
        else catalogue.distinct()
    )


def _is_broadcastable(catalogue: DataFrame) -> bool:
    text_bytes_expr = "octet_length(concat_ws('', song, artist, song_id, artist_id))"
    n_songs, n_bytes = catalogue.selectExpr(
        "count(*)", f"nvl(sum({text_bytes_expr}), 0)"
    ).first()
    return n_songs <= MAX_BROADCAST_SONGS and n_bytes <= MAX_BROADCAST_TEXT


def find_hot_recordings(plays: DataFrame, songs: DataFrame) -> DataFrame | None:
    """Sample plays to find hot recordings to broadcast when the full catalogue is too large.

    Each sampled recording is returned with all its ids, or null ids if it is not in the catalogue.
    Sampling affects only the join strategy for a play, never the result. Returns None if the full
    catalogue can be broadcast, or if the hot recordings are themselves too large.
    """
    catalogue = select_recordings(songs)
    if _is_broadcastable(catalogue):
        return None
    play_keys = plays.select(*RECORDING_KEY)
    # Leave headroom for recordings that have multiple ids.
    sample_fraction = min(1.0, 0.8 * MAX_BROADCAST_SONGS / max(play_keys.count(), 1))
    sampled_keys = materialize(
        play_keys.sample(sample_fraction, seed=1).dropna().distinct()
    )
    candidates = prefilter_by_key_hash(
        catalogue, sampled_keys, sampled_keys.count(), RECORDING_KEY
    ).distinct()
    hot_recordings = materialize(sampled_keys.join(candidates, RECORDING_KEY, "left"))
    return hot_recordings if _is_broadcastable(hot_recordings) else None


def songplay_rows(
    logdata: DataFrame,
    songs: DataFrame,
    *,
    ignore_trailing_spaces: bool = False,
    omit: Sequence[str] = (),
    by_time: bool = False,
    broadcast_hits: bool = False,
) -> DataFrame:
    """Build the fact table's eight value columns from distinct user plays at second precision.

    Plays are left-joined to the catalogue on exact title, artist and duration. A play gets the
    ids of every matching row, or null ids if there is no match.

    Args:
        ignore_trailing_spaces: Trim trailing spaces from titles and artist names before joining.
        omit: Columns from ``LONG_TEXT_COLUMNS`` to drop. Does not affect which rows are returned.
        by_time: Range-partition by time, in the same shuffle used for deduplication.
        broadcast_hits: Broadcast the result of ``find_hot_recordings`` for a large catalogue.
            This avoids a shuffle for most plays, at the cost of three more scans of the log.
    """
    if ignore_trailing_spaces:
        logdata = logdata.withColumns(
            {name: F.rtrim(name) for name in ("song", "artist")}
        )
        songs = songs.withColumns(
            {name: F.rtrim(name) for name in ("title", "artist_name")}
        )
    plays = extract_plays(logdata)
    hot_recordings = find_hot_recordings(plays, songs) if broadcast_hits else None
    return match_plays(
        plays, prepare_catalogue_for_join(songs), omit, hot_recordings, by_time
    )


def extract_plays(events: DataFrame) -> DataFrame:
    """Extract user plays with their ``RECORDING_KEY`` and the six fact columns from the log."""
    return get_user_plays(events).select(
        *RECORDING_KEY,
        from_epoch_seconds(event_second()).alias("sp_start_time"),
        F.col("user_id").cast("string").alias("sp_user_id"),
        F.col("level").alias("sp_level"),
        F.col("sessionid").alias("sp_session_id"),
        F.col("location").alias("sp_location"),
        F.col("useragent").alias("sp_user_agent"),
    )


def match_plays(
    plays: DataFrame,
    catalogue: DataFrame,
    omit: Sequence[str] = (),
    hot_recordings: DataFrame | None = None,
    by_time: bool = False,
) -> DataFrame:
    """Build distinct fact rows by joining ``extract_plays`` output to a deduplicated catalogue."""
    joined_df = join_plays_to_catalogue(
        plays.select("*", *fingerprint(omit)).drop(*omit), catalogue, hot_recordings
    )
    if by_time:
        joined_df = joined_df.repartitionByRange(*PLAY_EVENT_KEY)
    return joined_df.distinct().select(
        *(name for name in SONGPLAY_VALUES if name not in omit)
    )


def join_plays_to_catalogue(
    plays: DataFrame, catalogue: DataFrame, hot_recordings: DataFrame | None = None
) -> DataFrame:
    """Replace each play's ``RECORDING_KEY`` with catalogue ids, without deduplicating.

    Plays of ``hot_recordings`` use a broadcast join during the scan. For the rest, both sides of
    the join read directly from a shuffle unless the catalogue is broadcast, so adaptive query
    execution can split skewed partitions across tasks.
    """
    remaining_plays = plays
    if hot_recordings is not None:
        remaining_plays = plays.join(
            F.broadcast(hot_recordings.select(*RECORDING_KEY)),
            RECORDING_KEY,
            "left_anti",
        )
    joined_df = remaining_plays.join(catalogue, RECORDING_KEY, "left")
    if hot_recordings is not None:
        joined_df = joined_df.unionByName(
            plays.join(F.broadcast(hot_recordings), RECORDING_KEY)
        )
    id_renames = {"song_id": "sp_song_id", "artist_id": "sp_artist_id"}
    return joined_df.drop(*RECORDING_KEY).withColumnsRenamed(id_renames)


def user_rows(logdata: DataFrame) -> DataFrame:
    """Build the user dimension: one row per distinct user, name, gender and subscription level."""
    return (
        get_user_events(logdata)
        .select(
            "user_id",
            F.col("firstname").alias("first_name"),
            F.col("lastname").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
        .sortWithinPartitions("user_id")
    )


def build_song_dimension(songs: DataFrame) -> DataFrame:
    """Build the song dimension from the catalogue's distinct song records."""
    artist_id = F.col("artist_id").alias("artists_id")
    return songs.select("song_id", "title", artist_id, "year", "duration").distinct()


def build_artist_dimension(songs: DataFrame) -> DataFrame:
    """Build the artist dimension from the catalogue's distinct artist records."""
    attributes = ["name", "location", "latitude", "longitude"]
    attribute_columns = [
        F.col(f"artist_{attribute}").alias(attribute) for attribute in attributes
    ]
    return songs.select("artist_id", *attribute_columns).distinct()


def time_rows(logdata: DataFrame) -> DataFrame:
    """Build the time dimension: calendar attributes for each second with an event on any page."""
    return (
        logdata.select(event_second().alias("second"))
        .distinct()
        .select(from_epoch_seconds(F.col("second")).alias("start_time"))
        .withColumns(calendar_units(F.col("start_time")))
    )


def build_dimensions(logdata: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """Build the four dimensions, keyed by table name."""
    return {
        "users": user_rows(logdata),
        "song": build_song_dimension(songs),
        "artist": build_artist_dimension(songs),
        "time": time_rows(logdata),
    }


def with_dense_ids(songplays: DataFrame) -> DataFrame:
    """Assign fact rows sequential ids from 1 to N, ordered by time and then the other columns."""
    values_df = songplays.select(*SONGPLAY_VALUES)
    return with_row_number(values_df, SONGPLAY_VALUES, SONGPLAY_ID).select(
        SONGPLAY_ID, *SONGPLAY_VALUES
    )


def read_star_schema(
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
    omit: Sequence[str] = LONG_TEXT_COLUMNS,
) -> dict[str, DataFrame]:
    """Read the given star schema tables (default: all five), dropping fact columns in ``omit``.

    If ``data_dir`` is a warehouse, its published tables are returned. Otherwise they are built
    from the directory's staged log and catalogue, and the fact rows have no surrogate key.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        published_tables = warehouse.published_star().tables
        return {
            name: published_tables[name].read().drop(*omit)
            for name in table_names or STAR_TABLES
        }
    logdata, songs = read_staging(spark, data_dir)
    builders = {
        "songplays": lambda: songplay_rows(
            logdata, songs, omit=omit, broadcast_hits=True
        ),
        "users": lambda: user_rows(logdata),
        "song": lambda: build_song_dimension(songs),
        "artist": lambda: build_artist_dimension(songs),
        "time": lambda: time_rows(logdata),
    }
    return {name: builders[name]() for name in table_names or STAR_TABLES}


def read_songplays(
    spark: SparkSession, data_dir: str, omit: Sequence[str] = LONG_TEXT_COLUMNS
) -> DataFrame:
    """Read the fact table from a warehouse or data directory, dropping the columns in ``omit``."""
    return read_star_schema(spark, data_dir, "songplays", omit=omit)["songplays"]


def songplay_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with gap-free, time-ordered ids that are deterministic across rebuilds."""
    return with_dense_ids(read_songplays(spark, data_dir, omit=()))


def songplays_ignoring_trailing_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows, emulating a warehouse whose string comparisons ignore trailing spaces."""
    logdata, songs = read_staging(spark, data_dir)
    return songplay_rows(
        logdata, songs, ignore_trailing_spaces=True, broadcast_hits=True
    )
