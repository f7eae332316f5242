"""Null-safe joins whose skewed partitions can be split by adaptive query execution (AQE)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.fingerprints import fingerprint
from starmart.storage.scratch import materialize

# Maximum number of 8-byte hashes to broadcast to the executors.
MAX_BROADCAST_HASHES = 500_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed, to a ``lookup`` table aggregated by ``keys``.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A plain join to an aggregate reuses
    the aggregate's partitioning, which leaves a hot key in a single task. Joining on a struct
    of the keys meets both conditions, at the cost of one extra shuffle of the small side.
    Spark still broadcasts ``lookup`` when it is small enough.

    Null keys match each other. ``how`` is inner, left, left_semi or left_anti.
    """
    join_key = F.struct(*keys)
    right = lookup.withColumn("_key", join_key).drop(*keys)
    return df.join(right, join_key == F.col("_key"), how).drop("_key")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows of ``df`` with no match in ``other`` on ``columns``, treating nulls as equal."""
    return lookup_join(df, other.select(*columns), columns, "left_anti")


def anti_join_wide_rows(
    df: DataFrame, other: DataFrame, range_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``df`` not in ``other``, range-partitioned by ``range_columns``.

    ``df`` is shuffled once. From ``other``, only the range columns and a fingerprint are shuffled.
    """
    row_fingerprint = F.struct(*fingerprint(df.columns))
    existing_fingerprints = other.select(
        *range_columns, row_fingerprint.alias("_known")
    )
    dedup_window = Window.partitionBy(*range_columns, "_content").orderBy(
        F.isnull("_known")
    )
    return (
        df.unionByName(existing_fingerprints, allowMissingColumns=True)
        .repartitionByRange(*range_columns)
        .withColumn("_content", F.coalesce("_known", row_fingerprint))
        .withColumn("_copy", F.row_number().over(dedup_window))
        .filter((F.col("_copy") == 1) & F.isnull("_known"))
        .select(*df.columns)
    )


def is_small_batch(n_rows: int) -> bool:
    """Return whether a batch is small enough to broadcast one hash per row."""
    return n_rows <= MAX_BROADCAST_HASHES


def prefilter_by_key_hash(
    table: DataFrame, batch: DataFrame, n_batch_rows: int, columns: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows of a large table that match ``batch`` on ``columns``.

    Joining a batch to a table shuffles the table. If the batch is small enough, its key hashes are
    broadcast to filter the table during the scan. Otherwise the table is returned unfiltered.
    """
    if not is_small_batch(n_batch_rows):
        return table
    key_hash = F.xxhash64(*columns)
    batch_hashes = F.broadcast(batch.select(key_hash.alias("_hash")))
    return table.join(batch_hashes, key_hash == F.col("_hash"), "left_semi")


class BloomFilter:
    """A Bloom filter over a batch's ``columns``, used to filter a table during its scan.

    It is stored as a broadcast table of 64-bit words whose size is bounded regardless of the batch
    size. The false positive rate grows with the batch.
    """

    def __init__(self, batch: DataFrame, columns: Sequence[str]):
        self._word = F.pmod(
            F.xxhash64(*columns), F.lit(max(2 * MAX_BROADCAST_HASHES, 1))
        )
        self._bits = _hash_to_bit_mask(columns, 1).bitwiseOR(
            _hash_to_bit_mask(columns, 2)
        )
        words = batch.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._bits).alias("_bits")
        )
        self._words = F.broadcast(materialize(words))

    def possible(self, table: DataFrame) -> DataFrame:
        """Return the rows that may match the batch: all true matches plus any false positives."""
        return self._sift(table, True)

    def impossible(self, table: DataFrame) -> DataFrame:
        """Return the rows that the filter rules out, which definitely do not match the batch."""
        return self._sift(table, False)

    def _sift(self, table: DataFrame, keep_matches: bool) -> DataFrame:
        might_match = F.col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        joined = table.join(self._words, self._word == F.col("_word"), "left")
        return joined.filter(might_match == keep_matches).drop("_word", "_bits")


def _hash_to_bit_mask(columns: Sequence[str], seed: int) -> Column:
    bit_index = F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def prefilter_by_hash_or_bloom(
    table: DataFrame, batch: DataFrame, n_batch_rows: int, columns: Sequence[str]
) -> DataFrame:
    """Prefilter with ``prefilter_by_key_hash``, or with a ``BloomFilter`` if the batch is large."""
    if is_small_batch(n_batch_rows):
        return prefilter_by_key_hash(table, batch, n_batch_rows, columns)
    return BloomFilter(batch, columns).possible(table)


def rows_matching(
    table: DataFrame, batch: DataFrame, n_batch_rows: int, columns: Sequence[str]
) -> DataFrame:
    """Return exactly the rows of a large table that match ``batch`` on ``columns``."""
    candidates = prefilter_by_hash_or_bloom(table, batch, n_batch_rows, columns)
    return lookup_join(
        candidates, batch.select(*columns).distinct(), columns, "left_semi"
    )
