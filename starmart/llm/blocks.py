"""Helpers for running NumPy code in Spark tasks on Arrow blocks of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starmart.storage.files import Location
from starmart.storage.scratch import create_scratch_dir

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_SIZE = 1 << 20
# A task holds a few batches in memory at a time, in both the JVM and Python.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def block_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    block_size: int = BLOCK_SIZE,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to its input columns one block at a time.

    A block holds at most ``block_size`` bytes or items of the first column, or one oversized row.
    """
    prepare_workers(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        blocks = split_ranges_by_size(get_lengths(columns[0]), block_size)
        results = [
            func(*(column[start:stop] for column in columns)) for start, stop in blocks
        ]
        # Workers are reused across tasks and would otherwise hold their peak memory while idle.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for each use of its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of total size at most ``limit``. An oversized item gets its own range."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` so that no group spans multiple batches."""
    pending = None
    for batch in batches:
        table = pa.table(batch)
        if pending is not None:
            table = pa.concat_tables([pending, table])
        last_group_start = group_offsets(table, keys)[-2]
        if last_group_start:
            yield table[:last_group_start]
        pending = table[last_group_start:]
    if pending is not None:
        yield pending


def group_offsets(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal numeric ``keys``, plus the final end offset."""
    key_changed = np.any([np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.r_[0, np.flatnonzero(key_changed) + 1, len(table)]


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the length of each list, with 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, plus the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the counts or flags between consecutive offsets, which must span all of ``values``."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, along with their offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix. Inverse of ``matrix_to_lists``."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this library to the Python workers and limit the Arrow batch size.

    The batch size is a session-level setting. A user-configured value is left unchanged.
    """
    _distribute_package_once(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


@cache
def _distribute_package_once(context: SparkContext) -> None:
    package = Path(__file__).parents[1]
    if not package.is_dir():
        # The library runs from an archive, which spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    # Use a unique name: two threads could both get here, and Spark rejects duplicate file names.
    name = f"starmart-{uuid.uuid4().hex}.zip"
    target = Location(
        spark, f"{create_scratch_dir(spark, 'code', lasting=True)}/{name}"
    )
    target.write_bytes(buffer.getvalue())
    context.addPyFile(target.qualified())
