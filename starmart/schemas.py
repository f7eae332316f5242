"""Schemas for the warehouse tables and their inputs.

Parquet has neither ``NOT NULL`` constraints nor byte limits for strings, so both are declared as
field metadata. They are stored with the data and enforced by the loader.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


def column(name: str, data_type: DataType, required: bool = False) -> StructField:
    """Define a column that allows nulls unless marked as required."""
    return StructField(name, data_type, metadata={"required": required})


def text(
    name: str, max_bytes: int | None = None, required: bool = False
) -> StructField:
    """Define a string column with an optional maximum length in UTF-8 bytes."""
    limit = {} if max_bytes is None else {"max_bytes": max_bytes}
    return StructField(name, StringType(), metadata={"required": required, **limit})


def is_required(field: StructField) -> bool:
    """Return whether the column must be non-null."""
    return field.metadata.get("required", False)


def is_text(field: StructField) -> bool:
    """Return whether the column has string type."""
    return isinstance(field.dataType, StringType)


def get_byte_limit(field: StructField) -> int | None:
    """Return the column's maximum length in UTF-8 bytes, or None if it has no limit."""
    return field.metadata.get("max_bytes")


# The seven warehouse tables: column names, types, byte limits and required columns.
LOGDATA_SCHEMA = StructType(
    [
        text("artist", 255),
        text("auth", 20),
        text("firstname", 20),
        text("gender", 4),
        column("iteminsession", BIGINT),
        text("lastname", 10),
        column("length", DOUBLE),
        text("level", 5, required=True),
        text("location", 50),
        text("method", 5, required=True),
        text("page", 30, required=True),
        column("registration", DOUBLE),
        column("sessionid", BIGINT, required=True),
        text("song", 255),
        column("status", BIGINT, required=True),
        column("ts", BIGINT, required=True),
        text("useragent", 255),
        text("userid", 20, required=True),
    ]
)
SONGS_SCHEMA = StructType(
    [
        column("num_songs", INT, required=True),
        text("artist_id", 20),
        column("artist_latitude", DOUBLE),
        column("artist_longitude", DOUBLE),
        text("artist_location", 255),
        text("artist_name", 255),
        text("song_id", 20),
        text("title", 255, required=True),
        column("duration", DOUBLE),
        column("year", INT),
    ]
)
SONGPLAYS_SCHEMA = StructType(
    [
        column("sp_songplay_id", BIGINT, required=True),
        column("sp_start_time", TIMESTAMP),
        text("sp_user_id", 20, required=True),
        text("sp_level", 5),
        text("sp_song_id", 20),
        text("sp_artist_id", 20),
        column("sp_session_id", BIGINT),
        text("sp_location", 50),
        text("sp_user_agent", 255),
    ]
)
DIM_USERS_SCHEMA = StructType(
    [
        column("user_id", INT, required=True),
        text("first_name", 20),
        text("last_name", 20),
        text("gender", 4),
        text("level", 5, required=True),
    ]
)
DIM_SONG_SCHEMA = StructType(
    [
        text("song_id", 20),
        text("title", 255, required=True),
        text("artists_id", 20),
        column("year", INT),
        column("duration", DOUBLE),
    ]
)
DIM_ARTIST_SCHEMA = StructType(
    [
        text("artist_id", 20),
        text("name", 255),
        text("location", 255),
        column("latitude", DOUBLE),
        column("longitude", DOUBLE),
    ]
)
DIM_TIME_SCHEMA = StructType(
    [
        column("start_time", TIMESTAMP, required=True),
        column("hour", INT, required=True),
        column("day", INT, required=True),
        column("week", INT, required=True),
        column("month", INT, required=True),
        column("year", INT, required=True),
        column("weekday", INT, required=True),
    ]
)

STAGING_TABLES = {"logdata": LOGDATA_SCHEMA, "songs": SONGS_SCHEMA}
DIMENSIONS = {
    "users": DIM_USERS_SCHEMA,
    "song": DIM_SONG_SCHEMA,
    "artist": DIM_ARTIST_SCHEMA,
    "time": DIM_TIME_SCHEMA,
}
STAR_TABLES = {"songplays": SONGPLAYS_SCHEMA, **DIMENSIONS}
WAREHOUSE_TABLES = {**STAGING_TABLES, **STAR_TABLES}

EVENT_COLUMNS = LOGDATA_SCHEMA.fieldNames()
SONGPLAY_ID, *SONGPLAY_VALUES = SONGPLAYS_SCHEMA.fieldNames()

# Records rejected during a load, with their source location and rejection reason.
REJECTS_SCHEMA = StructType(
    [
        text("target"),
        text("file_path"),
        column("line_no", BIGINT),
        text("reason"),
        text("column_name"),
        text("body"),
    ]
)

# Incremental batches for the two staging tables.
LOG_BATCHES_SCHEMA = StructType(
    [column("batch_no", INT), column("received_at", TIMESTAMP), *LOGDATA_SCHEMA]
)
SONG_BATCHES_SCHEMA = StructType(
    [column("record_id", BIGINT), column("batch_no", INT), *SONGS_SCHEMA]
)

# Raw JSON files and the log's JSONPath mapping, stored as Parquet.
LOG_LINES_SCHEMA = StructType(
    [text("file_path"), column("line_no", BIGINT), text("body")]
)
SONG_FILES_SCHEMA = StructType([text("file_path"), text("body")])
LOG_JSONPATHS_SCHEMA = StructType([column("column_no", BIGINT), text("json_path")])

# Raw log lines in numbered batches, and user erasure requests.
LOG_ROLLOUT_SCHEMA = StructType([*LOG_LINES_SCHEMA, column("batch_no", INT)])
ERASURE_REQUESTS_SCHEMA = StructType(
    [column("request_id", BIGINT), text("userid"), column("requested_at", TIMESTAMP)]
)

INPUT_TABLES = {
    **STAGING_TABLES,
    "log_batches": LOG_BATCHES_SCHEMA,
    "song_batches": SONG_BATCHES_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "song_files": SONG_FILES_SCHEMA,
    "log_jsonpaths": LOG_JSONPATHS_SCHEMA,
    "log_rollout": LOG_ROLLOUT_SCHEMA,
    "erasure_requests": ERASURE_REQUESTS_SCHEMA,
}
