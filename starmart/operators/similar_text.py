"""An exact edit-distance join that avoids all-pairs comparison within large blocks.

If a string is split into k + 1 segments, k edits leave at least one segment unchanged and near its
original position. Segments therefore serve as join keys, and only strings that share one are
compared (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join


def fuzzy_join(
    probe_df: DataFrame,
    probe_col: str,
    index_df: DataFrame,
    index_col: str,
    keys: Sequence[str],
    max_distance: int,
    block_size_threshold: int = 64,
) -> DataFrame:
    """Join rows with equal blocking ``keys`` whose strings are within ``max_distance`` edits.

    Adds the Levenshtein ``distance``. Blocks with up to ``block_size_threshold`` index rows are
    compared directly, which is cheaper than segmenting their strings. In larger blocks, a pair
    appears once per shared segment.
    """
    blocks = index_df.groupBy(*keys).agg(
        (F.count("*") > block_size_threshold).alias("_large")
    )

    def explode_segments(df: DataFrame, segment_keys: Column) -> DataFrame:
        join_keys = F.when(F.col("_large"), segment_keys).otherwise(F.array(F.lit(0)))
        return (
            lookup_join(df, blocks, keys)
            .withColumn("_piece", F.explode(join_keys))
            .drop("_large")
        )

    return (
        explode_segments(probe_df, _build_probe_keys(F.col(probe_col), max_distance))
        .join(
            explode_segments(
                index_df, _build_index_keys(F.col(index_col), max_distance)
            ),
            [*keys, "_piece"],
        )
        .withColumn("distance", F.levenshtein(probe_col, index_col, max_distance))
        .filter(F.col("distance") >= 0)
        .drop("_piece")
    )


def _build_index_keys(text: Column, max_distance: int) -> Column:
    segment_ids = F.lit(list(range(max_distance + 1)))
    return F.transform(
        segment_ids,
        lambda i: _build_segment_key(text, F.length(text), i, 0, max_distance + 1),
    )


def _build_probe_keys(text: Column, max_distance: int) -> Column:
    """Build a key for each substring of ``text`` that could be an unchanged segment of a match.

    Segment i only needs to be probed at offsets where at most i edits precede it and the
    remaining edits follow it.
    """
    probe_specs = [
        [length_diff, segment_id, offset]
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_id in range(max_distance + 1)
        for offset in range(-segment_id, segment_id + 1)
        if abs(length_diff - offset) <= max_distance - segment_id
    ]
    return F.array_distinct(
        F.transform(
            F.lit(probe_specs),
            lambda spec: _build_segment_key(
                text, F.length(text) - spec[0], spec[1], spec[2], max_distance + 1
            ),
        )
    )


def _build_segment_key(
    text: Column,
    length: Column,
    segment_id: Column,
    offset: Column | int,
    n_segments: int,
) -> Column:
    """Hash a segment of ``text``, with bounds computed for ``length`` and shifted by ``offset``."""
    start = F.floor(length * segment_id / n_segments).cast("int")
    end = F.floor(length * (segment_id + 1) / n_segments).cast("int")
    return F.xxhash64(
        length, segment_id, F.substring(text, start + offset + 1, end - start)
    )
