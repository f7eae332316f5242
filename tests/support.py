"""Test data builders and helpers for comparing results."""

import json
import math
import shutil
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.schemas import EVENT_COLUMNS, INPUT_TABLES
from starmart.settings import RejectPolicy, Settings
from starmart.sql_definitions import build_sql_query
from starmart.storage import rewrite

_MIXED_CASE_KEYS = [
    "firstName",
    "itemInSession",
    "lastName",
    "sessionId",
    "userAgent",
    "userId",
]
LOG_KEYS = {name: name for name in EVENT_COLUMNS} | {
    key.lower(): key for key in _MIXED_CASE_KEYS
}
LOG_PATHS = [f"$['{key}']" for key in LOG_KEYS.values()]


def to_epoch_millis(timestamp: str) -> int:
    """Convert an ISO timestamp in UTC to epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


NOON_MS = to_epoch_millis("2024-11-04 12:00")


def make_event(**overrides) -> dict:
    """Build a log row, by default a play of the song returned by ``make_song()``."""
    return {
        "artist": "Band",
        "auth": "Logged In",
        "firstname": "Ada",
        "gender": "F",
        "iteminsession": 0,
        "lastname": "Example",
        "length": 200.25,
        "level": "free",
        "location": "Town, XX",
        "method": "PUT",
        "page": "NextSong",
        "registration": 1.5e12,
        "sessionid": 1,
        "song": "Tune",
        "status": 200,
        "ts": NOON_MS,
        "useragent": '"Player/1.0"',
        "userid": "7",
    } | overrides


def make_song(**overrides) -> dict:
    """Build a song catalogue row."""
    return {
        "num_songs": 1,
        "artist_id": "A1",
        "artist_latitude": None,
        "artist_longitude": None,
        "artist_location": "",
        "artist_name": "Band",
        "song_id": "S1",
        "title": "Tune",
        "duration": 200.25,
        "year": 2001,
    } | overrides


def as_log_object(row: dict) -> dict:
    """Map a log row's column names to the JSON keys used in the raw files."""
    return {LOG_KEYS[name]: value for name, value in row.items()}


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of an input table to one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table])), path
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except for the default JSONPath mapping."""
    path_map = [
        {"column_no": i, "json_path": path} for i, path in enumerate(LOG_PATHS, start=1)
    ]
    tables = {"log_jsonpaths": path_map} | tables
    for name in INPUT_TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_json_lines(path: Path, *records: dict | str) -> None:
    """Write a JSON Lines file. Strings are written verbatim; log rows use their raw JSON keys."""
    objects = [
        as_log_object(r) if isinstance(r, dict) and "ts" in r else r for r in records
    ]
    lines = [
        json.dumps(entry) if isinstance(entry, dict) else entry for entry in objects
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def make_json_source_settings(
    base_dir: Path, on_reject: RejectPolicy = RejectPolicy.SKIP_RECORD
) -> Settings:
    """Create empty ``log`` and ``songs`` sources in ``base_dir`` and return warehouse settings."""
    for name in ("log", "songs"):
        (base_dir / name).mkdir()
    write_json_lines(base_dir / "paths.json", {"jsonpaths": LOG_PATHS})
    locations = (
        str(base_dir / name) for name in ("log", "paths.json", "songs", "warehouse")
    )
    return Settings(*locations, on_reject)


def read_table_as_dicts(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(query).fetchall()


def run_sql_definition(
    data_dir: str, name: str, query: str = "FROM result"
) -> list[tuple]:
    """Run ``query`` in DuckDB, with the SQL definition ``name`` as the CTE ``result``."""
    return run_duckdb_query(
        data_dir, f"WITH result AS ({build_sql_query(name)}) {query}"
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _rows_match(a, b)
    ]
    assert not mismatches, mismatches[:3]
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def _sort_key(row: tuple) -> list:
    return [(v is None, float(f"{v:.6e}") if isinstance(v, float) else v) for v in row]


def _rows_match(left: tuple, right: tuple) -> bool:
    return all(
        a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b))
        for a, b in zip(left, right, strict=True)
    )


def list_data_files(directory: str | Path) -> set[Path]:
    """List Parquet files recursively. Spark gives every file it writes a unique name."""
    return set(Path(directory).rglob("*.parquet"))


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. The plan is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def dying_in_rewrite_of(table: str) -> Iterator[None]:
    """Inject and expect a rewrite failure between deleting old partitions and writing new ones."""
    original_overwrite = rewrite._overwrite

    def failing_overwrite(
        df: DataFrame, location: str, partition_cols: list[str], mode: str
    ) -> None:
        if not location.endswith(f"/{table}"):
            return original_overwrite(df, location, partition_cols, mode)
        for partition in rewrite.TableRewrite(df.sparkSession, location).pending():
            shutil.rmtree(Path(location, partition), ignore_errors=True)
        raise OSError("the machine went away")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="went away"
    ):
        patch.setattr(rewrite, "_overwrite", failing_overwrite)
        yield
