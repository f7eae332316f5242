"""Distributed listing and reading of directories with many small files.

Spark's built-in file sources index every file on the driver, which does not scale to a catalogue
with one file per song. This module keeps the listing in a DataFrame instead. Functions that run in
tasks are nested so that Spark serializes them by value and the executors need only pyarrow.
"""

import re
from collections.abc import Iterable, Iterator
from pathlib import PurePosixPath
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import union_all
from starmart.storage.files import Location
from starmart.storage.scratch import materialize

# Hadoop URI schemes mapped to their pyarrow equivalents, for the file systems pyarrow supports.
_SCHEMES = {"file": "file", "gs": "gs", "hdfs": "hdfs", "s3": "s3", "s3a": "s3"}
_URI_UNSAFE_CHAR_PATTERN = r'[\x00-\x20"#%<>?\[\\\]^`{|}]'
_GLOB_CHAR_PATTERN = r"[\\*?\[\]{}]"
_FILES_PER_TASK = 10_000
_FILES_PER_BATCH = 500


class FileTree:
    """Recursively lists and reads files under a location, skipping those Spark treats as hidden."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        root_location = Location(spark, location)
        uri_match = re.fullmatch(
            r"((\w+):(?://([^/]*))?)(/.*)", root_location.qualified()
        )
        self._origin, scheme, authority, self._root = uri_match.groups("")
        self._uri = f"{_SCHEMES.get(scheme)}://{authority}{quote(self._root)}"
        self.is_reachable = scheme in _SCHEMES and root_location.is_folder()

    def listing(self) -> DataFrame:
        """List each file's ``file_path`` in Spark's format and ``name`` relative to the root."""
        uri, prefix = self._uri, self._origin + self._root

        def list_directories(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for directory in (
                name for batch in batches for name in batch["name"].to_pylist()
            ):
                entries = fs.get_file_info(FileSelector(root + directory))
                if visible := [
                    entry for entry in entries if entry.base_name[0] not in "._"
                ]:
                    names = [f"{directory}/{entry.base_name}" for entry in visible]
                    paths = [
                        re.sub(
                            _URI_UNSAFE_CHAR_PATTERN, lambda m: quote(m[0]), prefix + n
                        )
                        for n in names
                    ]
                    is_dir = [entry.type == FileType.Directory for entry in visible]
                    yield pa.record_batch(
                        {"name": names, "file_path": paths, "is_folder": is_dir}
                    )

        level_dfs = []
        dirs_df = self.spark.range(1).select(F.lit("").alias("name"))
        num_dirs = 1
        while num_dirs:
            entries_df = self._dealt(dirs_df, num_dirs).mapInArrow(
                list_directories, "name string, file_path string, is_folder boolean"
            )
            level_dfs.append(materialize(entries_df))
            dirs_df = level_dfs[-1].filter("is_folder").select("name")
            num_dirs = dirs_df.count()
        return union_all(level_dfs).filter("NOT is_folder").drop("is_folder")

    def folders_of(self, listing_df: DataFrame) -> list[str]:
        """Return the listed files' outermost parent directories, glob-escaped for Spark readers."""
        parents_df = listing_df.select(
            F.regexp_replace("name", r"[^/]+\z", "")
        ).distinct()
        dirs = {PurePosixPath(self._root + name) for (name,) in parents_df.collect()}
        outermost = sorted(str(path) for path in dirs if dirs.isdisjoint(path.parents))
        return [
            self._origin + re.sub(_GLOB_CHAR_PATTERN, r"\\\g<0>", path)
            for path in outermost
        ]

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Read each listed file into a row with its ``file_path`` and full contents as ``body``."""
        uri = self._uri

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)

            def read_bytes(name: str) -> bytes:
                with fs.open_input_stream(root + name) as file:
                    return file.read()

            for batch in batches:
                for chunk in pa.table(batch).to_batches(_FILES_PER_BATCH):
                    bodies = list(map(read_bytes, chunk["name"].to_pylist()))
                    yield pa.record_batch(
                        {"file_path": chunk["file_path"], "body": bodies}
                    )

        repartitioned_df = self._dealt(listing_df, listing_df.count())
        contents_df = repartitioned_df.mapInArrow(
            read_files, "file_path string, body binary"
        )
        return contents_df.withColumn("body", F.col("body").cast("string"))

    def _dealt(self, paths_df: DataFrame, num_paths: int) -> DataFrame:
        """Repartition paths based on row count, since each row is small but slow to process."""
        cores = self.spark.sparkContext.defaultParallelism
        return paths_df.repartition(
            max(min(num_paths, cores), num_paths // _FILES_PER_TASK, 1), "name"
        )
