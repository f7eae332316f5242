"""Parquet tables with a declared schema: unpartitioned, or partitioned by load or by day."""

from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, StructField, StructType

from starmart.operators.frames import create_empty_df
from starmart.operators.joins import prefilter_by_hash_or_bloom, null_safe_anti_join
from starmart.schemas import BIGINT, column, is_required, text
from starmart.storage.files import Location
from starmart.storage.rewrite import WHOLE_TABLE, TableRewrite


class Table:
    """A Parquet table. Writes resolve columns by name, and a missing directory reads as empty."""

    # Partition column names and types, in directory order.
    partitions: Mapping[str, DataType] = {}

    def __init__(self, spark: SparkSession, location: str, schema: StructType | str):
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._rewrite = TableRewrite(spark, location)

    def exists(self) -> bool:
        """Return whether the table's directory exists."""
        return Location(self.spark, self.location).exists()

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        if not (pending := self._rewrite.pending()):
            return self._own_rows(
                self._scan(self.location, [""] if self.exists() else [])
            )
        if not self.partitions:
            return self._scan(self._rewrite.draft, [""])
        paths = [*pending, *Location(self.spark, self.location).child_names()]
        partition_values = {
            path.split("/")[0].partition("=")[2] for path in paths if "=" in path
        }
        return self._scan_partitions(partition_values)

    def stored_schema(self) -> StructType:
        """Return the declared columns found in the table's files, with their constraints."""
        inferred_schema = self.spark.read.parquet(self.location).schema
        return StructType(
            [field for field in inferred_schema if field.name in self.schema.names]
        )

    def recreate(self) -> None:
        """Drop any existing data and create an empty table with the declared schema."""
        self.settle()
        empty_df = create_empty_df(self.spark, self.schema)
        self._declared(empty_df).write.parquet(self.location, "overwrite")

    def clear(self) -> None:
        """Truncate the table if it exists."""
        if self.exists():
            self.recreate()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.settle()
        writer = self._writer(df).option("partitionOverwriteMode", "static")
        writer.parquet(self.location, "overwrite")

    def rewrite(self, df: DataFrame) -> None:
        """Atomically overwrite an unpartitioned table with rows derived from it."""
        self._rewrite.run(self._declared(df), [], [WHOLE_TABLE])

    def settle(self) -> None:
        """Recover from an interrupted rewrite. Writers call this before reading the table."""
        self._rewrite.settle()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self.settle()
        self._writer(df).parquet(self.location, "append")

    def append_missing(
        self, df: DataFrame, max_rows: int, predicate: Column | None = None
    ) -> None:
        """Append the rows of ``df`` that are not already in the table.

        ``df`` holds at most ``max_rows`` distinct rows, which must all satisfy ``predicate`` if it
        is given. Existing rows that do not satisfy it are excluded from the comparison.
        """
        self.settle()
        existing_df = (
            self.read() if predicate is None else self.read().filter(predicate)
        )
        columns = self.schema.fieldNames()
        self.append(
            null_safe_anti_join(
                df,
                prefilter_by_hash_or_bloom(existing_df, df, max_rows, columns),
                columns,
            )
        )

    def _file_schema(self) -> StructType:
        return StructType(
            [*self.schema, *map(column, self.partitions, self.partitions.values())]
        )

    def _scan(self, base_path: str, subdirs: Collection[str]) -> DataFrame:
        if not subdirs:
            return create_empty_df(self.spark, self._file_schema())
        reader = self.spark.read.schema(self._file_schema()).option(
            "basePath", base_path
        )
        return reader.parquet(*(f"{base_path}/{subdir}" for subdir in sorted(subdirs)))

    def _own_rows(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.partitions)

    def _scan_partitions(self, partition_values: Iterable[object]) -> DataFrame:
        return self._own_rows(self._scan_files(partition_values))

    def _scan_files(self, partition_values: Iterable[object]) -> DataFrame:
        """Read the given top-level partitions without listing any others."""

        def scan_existing(base_path: str, subdirs: set[str]) -> DataFrame:
            return self._scan(
                base_path, list(filter(Location(self.spark, base_path).holds, subdirs))
            )

        partition_col, *_ = self.partitions
        requested = {f"{partition_col}={value}" for value in partition_values}
        pending = requested.intersection(
            path.split("/")[0] for path in self._rewrite.pending()
        )
        df = scan_existing(self.location, requested - pending)
        return (
            df.unionByName(scan_existing(self._rewrite.draft, pending))
            if pending
            else df
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._declared(df).write

    def _declared(self, df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Select the declared columns and ``extra_cols``. Nulls in required columns fail the write."""
        return df.select(
            *(
                _alias_with_metadata(_enforce_constraints_sql(f), f)
                for f in self.schema
            ),
            *extra_cols,
        )


def _enforce_constraints_sql(field: StructField) -> str:
    cast_sql = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
    error_sql = f"raise_error('null in required column {field.name}')"
    return f"coalesce({cast_sql}, {error_sql})" if is_required(field) else cast_sql


def _alias_with_metadata(sql_expr: str, field: StructField) -> Column:
    # Only an alias preserves the constraint metadata through the optimizer and into the files.
    return F.expr(sql_expr).alias(field.name, metadata=field.metadata)


class LoadPartitionedTable(Table):
    """A table partitioned by load number, so that rerunning a load overwrites its own rows."""

    partitions = {"load_no": BIGINT}

    def load(self, load_no: int) -> Table:
        """Return one load's partition as a table."""
        return Table(self.spark, f"{self.location}/load_no={load_no}", self.schema)

    def clear_load(self, load_no: int) -> None:
        """Delete any rows written by an incomplete load."""
        self.load(load_no).clear()

    def read_loads(self, last: int, after: int = 0) -> DataFrame:
        """Read the loads from ``after`` (exclusive) to ``last`` (inclusive)."""
        return self.read_some(range(after + 1, last + 1))

    def read_some(self, load_numbers: Iterable[int]) -> DataFrame:
        """Read the given loads."""
        return self._scan_partitions(load_numbers)

    def stored_rows(self, load_numbers: Iterable[int]) -> DataFrame:
        """Read the given loads including ``load_no``, in the schema ``rewrite_loads`` expects."""
        return self._scan_files(load_numbers)

    def rewrite_loads(self, df: DataFrame, load_numbers: Iterable[int]) -> None:
        """Atomically overwrite the given loads with a subset of their ``stored_rows``."""
        paths = (
            self.load(load_no).location.removeprefix(f"{self.location}/")
            for load_no in load_numbers
        )
        self._rewrite.run(df, list(self.partitions), paths)


class StagingTable(LoadPartitionedTable):
    """A table that is loaded from raw records.

    Each load writes all its records in a single pass. Loaded rows go to ``loaded=true`` along
    with their source file path, and records excluded from the load go to ``loaded=false``.
    """

    partitions = {**LoadPartitionedTable.partitions, "loaded": BooleanType()}

    def load(self, load_no: int) -> Table:
        return Table(
            self.spark, f"{super().load(load_no).location}/loaded=true", self.schema
        )

    def held_back(self, load_no: int) -> Table:
        """Return the ``loaded=false`` partition, which holds the records excluded from a load."""
        return Table(
            self.spark, f"{super().load(load_no).location}/loaded=false", self.schema
        )

    def clear_load(self, load_no: int) -> None:
        super().clear_load(load_no)
        self.held_back(load_no).clear()

    def stored_rows(self, load_numbers: Iterable[int]) -> DataFrame:
        return super().stored_rows(load_numbers).filter("loaded")

    def file_rows(self, load_no: int, df: DataFrame) -> None:
        """Overwrite a load with typed rows, filling missing optional columns with nulls."""
        missing_fields = [
            field
            for field in self.schema
            if field.name not in map(str.lower, df.columns)
        ]
        null_cols = {
            field.name: F.lit(None)
            for field in missing_fields
            if not is_required(field)
        }
        self.load(load_no).replace(df.withColumns(null_cols))

    def file_records(self, load_no: int, df: DataFrame, is_loaded: Column) -> DataFrame:
        """Overwrite a load with ``df``, partitioned by ``is_loaded``, and read all records back."""
        load_dir = super().load(load_no).location
        metadata_cols = [name for name in df.columns if name not in self.schema.names]
        data_cols = [_alias_with_metadata(field.name, field) for field in self.schema]
        output_df = df.select(*data_cols, *metadata_cols, is_loaded.alias("loaded"))
        writer = output_df.write.partitionBy("loaded").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(load_dir, "overwrite")
        return self.spark.read.schema(output_df.schema).parquet(load_dir).drop("loaded")

    def _file_schema(self) -> StructType:
        return StructType(
            [text("file_path"), column("line_no", BIGINT), *super()._file_schema()]
        )

    def _own_rows(self, df: DataFrame) -> DataFrame:
        return df.filter("loaded").drop("file_path", "line_no", *self.partitions)


class DailyTable(Table):
    """A table partitioned by UTC day, so that jobs read and rewrite only the affected days.

    ``day`` is the expression that computes a row's partition date.
    """

    partitions = {"utc_day": DateType()}

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType | str, day: Column
    ):
        super().__init__(spark, location, schema)
        self.day = day

    def days_of(self, df: DataFrame) -> set[date]:
        """Return the partition dates that ``df`` would be written to."""
        return set(count_rows_per_day(df, self.day))

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for ``days`` without listing files in any others."""
        return self._scan_partitions(days)

    def day_sizes(self) -> DataFrame:
        """Return the row count, file count and size in bytes of each ``utc_day`` partition."""
        day_schema = StructType([StructField("utc_day", DateType())])
        if self.exists():
            stored_df = self.spark.read.schema(day_schema).parquet(self.location)
            metadata_df = stored_df.select(
                "utc_day", "_metadata.file_path", "_metadata.file_size"
            )
        else:
            metadata_df = create_empty_df(
                self.spark,
                day_schema.add("file_path", "string").add("file_size", BIGINT),
            )
        return (
            metadata_df.groupBy(*metadata_df.columns)
            .count()
            .groupBy("utc_day")
            .agg(
                F.sum("count").alias("n_rows"),
                F.count("*").alias("n_files"),
                F.sum("file_size").alias("n_bytes"),
            )
        )

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from this table.

        An interrupted write can leave a partition missing until the same rows are written again.
        """
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location, "overwrite")

    def rewrite_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Atomically overwrite the partitions for ``days`` with rows derived from them."""
        partitioned_df = self._declared(self._by_day(df), "utc_day")
        self._rewrite.run(
            partitioned_df, ["utc_day"], (f"utc_day={day}" for day in days)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._declared(self._by_day(df), "utc_day").write.partitionBy("utc_day")

    def _by_day(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes one file for a low-volume day and splits a skewed day across tasks.
        return df.withColumn("utc_day", self.day).hint("rebalance", "utc_day")


class DailySummary(DailyTable):
    """A daily table with few rows per day regardless of input volume, such as totals or charts."""

    def _by_day(self, df: DataFrame) -> DataFrame:
        # Rebalancing would coalesce so few rows into one task, which would write the days serially.
        num_partitions = self.spark.sparkContext.defaultParallelism
        return df.withColumn("utc_day", self.day).repartition(num_partitions, "utc_day")


def count_rows_per_day(df: DataFrame, day: Column) -> dict[date, int]:
    """Count rows per ``day``. The collected result is bounded by the number of calendar days."""
    return dict(df.groupBy(day).count().collect())
