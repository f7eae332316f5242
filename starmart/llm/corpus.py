"""Read the corpus tables in a data directory and define the holdout split.

==============  ==========================================
``documents``   doc_id, text, lang, source, n_chars
``labels``      doc_id, quality (0 or 1), for some docs
``pages``       page_id, url, html
``embeddings``  vec_id, embedding
==============  ==========================================
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import ensure_parallelism
from starmart.operators.joins import is_small_batch
from starmart.sources.inputs import get_input_location


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with enough partitions to use all cores."""
    return ensure_parallelism(spark.read.parquet(get_input_location(data_dir, table)))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the third held out for evaluation. False for null ids."""
    return (F.crc32(F.col(id_col).cast("string")) % 3).eqNullSafe(1)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is small.

    This avoids shuffling text when joining it to a corpus. Larger inputs use a regular join.
    """
    return F.broadcast(df) if is_small_batch(df.count()) else df
