"""Warehouse storage: two staging tables and a star schema under one root directory.

::

    staging/<table>/load_no=<n>/        one partition per load, with loaded rows in loaded=true
    rejects/<table>/load_no=<n>/        quarantined records
    loaded_files/<table>/load_no=<n>/   one row per file that the load read
    star/copy_<0|1>/<table>/            the published star schema and the one being built
    erased_users/                       user ids excluded from loads, preserved across resets
    _journal/                           which loads are committed and which copy is published

All state needed by later runs is in this directory, so no metastore is required. A warehouse
supports any number of concurrent readers but only one writer.
"""

import threading
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.operators.frames import run_concurrently
from starmart.schemas import (
    DIMENSIONS,
    REJECTS_SCHEMA,
    STAGING_TABLES,
    WAREHOUSE_TABLES,
)
from starmart.storage.fact_table import FactTable
from starmart.storage.files import Journal, Location
from starmart.storage.revisions import CompactingTable
from starmart.storage.tables import LoadPartitionedTable, StagingTable, Table

LOADED_FILES_SCHEMA = (
    "file_path string, n_lines bigint, n_rejected bigint, first_bad_line bigint,"
    " committed boolean, n_loaded bigint"
)


def _initial_load_numbers() -> dict[str, int]:
    return dict.fromkeys(STAGING_TABLES, 0)


@dataclass(frozen=True)
class WarehouseStatus:
    """The warehouse state recorded in the journal.

    Attributes:
        resets: Number of times the warehouse has been reset.
        loads: Last committed load of each staging table. Later loads are not visible.
        built_from: Last load of each staging table included in the published star schema.
        release: Number of star schemas published since the last reset.
        built_by: Build attempt that wrote each published table.
        attempts: Number of build attempts started for the next star schema.
        finished: Build attempt that wrote each completed table of the next star schema.
        deliveries: For each numbered log delivery, the load that staged it and its watermark.
        log_schema: Schema of the log staging table, if it has changed since the last reset.
        added_paths: Path map entry for each column added to the log staging table.
        log_quarantine_from: Load whose rejected log lines supersede those of all earlier loads.
    """

    resets: int = 0
    loads: dict[str, int] = field(default_factory=_initial_load_numbers)
    built_from: dict[str, int] = field(default_factory=_initial_load_numbers)
    release: int = 0
    built_by: dict[str, int] = field(default_factory=dict)
    attempts: int = 0
    finished: dict[str, int] = field(default_factory=dict)
    deliveries: dict[str, dict[str, Any]] = field(default_factory=dict)
    log_schema: dict[str, Any] | None = None
    added_paths: dict[str, str] = field(default_factory=dict)
    log_quarantine_from: int = 1


class StarSchema:
    """One copy of the fact table and its four dimensions."""

    def __init__(self, spark: SparkSession, location: str):
        self.fact = FactTable(spark, f"{location}/songplays")
        self.dimensions = {
            name: Table(spark, f"{location}/{name}", schema)
            for name, schema in DIMENSIONS.items()
        }
        self.tables: dict[str, Table] = {"songplays": self.fact, **self.dimensions}


class Warehouse:
    """The tables under one location and the journal that tracks their loads and builds."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._journal = Journal(spark, f"{self.location}/_journal")
        self._journal_lock = threading.RLock()

    def exists(self) -> bool:
        """Return whether a reset, load or build has initialized a warehouse at this location."""
        return bool(self._journal.latest())

    def claim(self) -> None:
        """Initialize a warehouse in a new or empty directory. Raise if it holds unrelated data.

        Every writer calls this first, so that a mistyped location cannot cause data loss.
        """
        with self._journal_lock:
            if self.exists():
                return
            if Location(self.spark, self.location).holds_data():
                raise FileExistsError(
                    f"{self.location} is neither a warehouse nor empty"
                )
            self._update()

    def staging(self, name: str) -> StagingTable:
        """Return the ``logdata`` or ``songs`` staging table, with any schema changes applied."""
        evolved_schema = self.status().log_schema if name == "logdata" else None
        return self._staging(
            name, evolved_schema and StructType.fromJson(evolved_schema)
        )

    def rejects(self, name: str) -> LoadPartitionedTable:
        """Return the quarantine table for a staging table."""
        return LoadPartitionedTable(
            self.spark, f"{self.location}/rejects/{name}", REJECTS_SCHEMA
        )

    def loaded_files(self, name: str) -> CompactingTable:
        """Return the audit table of a staging table's source files and their load outcomes."""
        return CompactingTable(
            self.spark, f"{self.location}/loaded_files/{name}", LOADED_FILES_SCHEMA
        )

    def erased_users(self) -> Table:
        """Return the table of erased user ids, which must not be loaded again."""
        return Table(self.spark, f"{self.location}/erased_users", "user_id int")

    def published_star(self) -> StarSchema:
        """Return the star schema currently visible to readers."""
        return self._star(self.status().release)

    def table(self, name: str) -> Table:
        """Return a staging table or published star schema table by name."""
        return (
            self.staging(name)
            if name in STAGING_TABLES
            else self.published_star().tables[name]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table by name, excluding rows from incomplete loads or builds."""
        if name in STAGING_TABLES:
            return self.staging(name).read_loads(self.status().loads[name])
        return self.table(name).read()

    def read_rejects(self, name: str) -> DataFrame:
        """Read the records rejected by a staging table's committed loads."""
        status = self.status()
        first_load_no = status.log_quarantine_from if name == "logdata" else 1
        return self.rejects(name).read_loads(
            status.loads[name], after=first_load_no - 1
        )

    def read_loaded_files(self, name: str) -> DataFrame:
        """Read the source file audit records for a staging table's committed loads."""
        return self.loaded_files(name).read_loads(self.status().loads[name])

    def read_unbuilt(self, name: str) -> DataFrame:
        """Read the staged rows not yet included in the published star schema."""
        status = self.status()
        return self.staging(name).read_loads(
            status.loads[name], after=status.built_from[name]
        )

    def create_views(self) -> None:
        """Register all seven tables as temporary views for ``spark.sql``."""
        for name in WAREHOUSE_TABLES:
            self.read(name).createOrReplaceTempView(name)

    def status(self) -> WarehouseStatus:
        """Return the status from the latest journal entry."""
        return WarehouseStatus(**self._journal.latest())

    def reset(self) -> None:
        """Drop all loaded and built data, and recreate the seven warehouse tables empty."""
        self.claim()
        active_star = self._star(0)
        standby_star = self._star(1)
        required_tables = [
            *map(self._staging, STAGING_TABLES),
            *active_star.tables.values(),
        ]
        optional_tables = [
            *map(self.rejects, STAGING_TABLES),
            *map(self.loaded_files, STAGING_TABLES),
            *standby_star.tables.values(),
            active_star.fact.set_aside,
            standby_star.fact.set_aside,
        ]
        tables = required_tables + [
            table for table in optional_tables if table.exists()
        ]
        run_concurrently(self.spark, *(table.recreate for table in tables))
        self._journal.record(**asdict(WarehouseStatus(resets=self.status().resets + 1)))

    def begin_load(self, name: str) -> int:
        """Clear any uncommitted load of a staging table and return its next load number."""
        self.claim()
        load_no = self.status().loads[name] + 1
        tables = (self.staging(name), self.rejects(name), self.loaded_files(name))
        for table in tables:
            table.clear_load(load_no)
        return load_no

    def complete_loads(self, *names: str, **changes: Any) -> None:
        """Atomically commit the staging tables' new loads along with any other status changes.

        A partially built star schema lacks the new rows, so its completed tables are invalidated.
        """
        loads = self.status().loads
        completed = {name: loads[name] + 1 for name in names}
        self._update(loads=loads | completed, attempts=0, finished={}, **changes)

    def change_log_schema(
        self, schema: StructType, added_paths: dict[str, str]
    ) -> None:
        """Record the log staging table's new schema and the JSON paths of all added columns."""
        self.claim()
        self._update(log_schema=schema.jsonValue(), added_paths=added_paths)

    def discard_unpublished(self) -> None:
        """Clear any uncommitted log load and the unpublished copy of the star schema."""
        self.begin_load("logdata")
        self._update(attempts=0, finished={})
        standby_star = self._star(self.status().release + 1)
        run_concurrently(
            self.spark, *(table.clear for table in standby_star.tables.values())
        )

    def begin_build(self) -> StarSchema:
        """Record a new build attempt and return the unpublished star schema copy to write to."""
        self.claim()
        status = self.status()
        self._update(attempts=status.attempts + 1)
        return self._star(status.release + 1)

    def finish_table(self, name: str) -> None:
        """Mark a table of the next star schema as completed by the current build attempt."""
        with self._journal_lock:
            status = self.status()
            self._update(finished={**status.finished, name: status.attempts})

    def publish(self) -> None:
        """Atomically switch readers to all five tables of the newly built star schema."""
        status = self.status()
        self._update(
            release=status.release + 1,
            built_from=status.loads,
            built_by=status.finished,
            attempts=0,
            finished={},
        )

    def finish_extension(self) -> None:
        """Record that all committed loads were incrementally applied to the published star schema."""
        self._update(built_from=self.status().loads)

    def _staging(self, name: str, schema: StructType | None = None) -> StagingTable:
        location = f"{self.location}/staging/{name}"
        return StagingTable(self.spark, location, schema or STAGING_TABLES[name])

    def _star(self, release: int) -> StarSchema:
        return StarSchema(self.spark, f"{self.location}/star/copy_{release % 2}")

    def _update(self, **changes: Any) -> None:
        with self._journal_lock:
            self._journal.record(**asdict(replace(self.status(), **changes)))
