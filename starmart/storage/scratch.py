"""Scratch storage in the cluster's shared checkpoint directory."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_removals", default=None
)


def create_scratch_dir(spark: SparkSession, purpose: str, lasting: bool = False) -> str:
    """Create a temporary directory accessible to every executor and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits. Outside a scope, or if ``lasting``
    is true, it is kept until the application ends.
    """
    path = (
        f"{_get_shared_root(spark).rstrip('/')}/starmart-{purpose}-{uuid.uuid4().hex}"
    )
    cleanup = Location(spark, path).make_temporary_folder()
    if not lasting and (stack := _cleanup_stack.get()) is not None:
        stack.callback(cleanup)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def resolve_output_location(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return the output path for ``name``, under ``output_dir`` or else a new scratch directory.

    Marker files in ``output_dir`` track the names in use, so existing data that this library did
    not write is never overwritten.
    """
    if output_dir is None:
        return f"{create_scratch_dir(spark, name)}/{name}"
    location, marker = (
        f"{output_dir.rstrip('/')}/{part}" for part in (name, f"_starmart/{name}")
    )
    if not Location(spark, marker).exists():
        if Location(spark, location).holds_data():
            raise FileExistsError(
                f"{location} holds data that no job of this library wrote"
            )
        Location(spark, marker).write_text("")
    return location


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the
    table supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    location = f"{create_scratch_dir(spark, 'step')}/rows"
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
