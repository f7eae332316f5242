"""Compare two versions of the fact table to validate a migration from another warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_or_zero
from starmart.functions.fingerprints import fingerprint
from starmart.functions.times import play_date
from starmart.plans.star import LONG_TEXT_COLUMNS, read_songplays, songplay_rows
from starmart.schemas import SONGPLAY_VALUES
from starmart.sources.inputs import read_staging
from starmart.storage.warehouse import Warehouse


def compare_facts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two fact tables, returning daily counts of matching plays and rows on only one side.

    Surrogate keys are ignored, since each warehouse generates its own.
    """
    comparison_columns = ["sp_start_time", *fingerprint(SONGPLAY_VALUES)]
    signed_df = old_df.select(*comparison_columns, F.lit(-1).alias("sign")).union(
        new_df.select(*comparison_columns, F.lit(1))
    )
    count_diff = F.col("surplus")
    return (
        signed_df.groupBy(*signed_df.drop("sign").columns)
        .agg(F.sum("sign").alias("surplus"))
        .groupBy(play_date().alias("play_date"))
        .agg(
            F.count_if(count_diff == 0).alias("n_same"),
            sum_or_zero(F.when(count_diff < 0, -count_diff)).alias("n_only_old"),
            sum_or_zero(F.when(count_diff > 0, count_diff)).alias("n_only_new"),
        )
    )


def trailing_space_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per day affected by migrating from a warehouse that ignores trailing spaces."""
    logdata, songs = read_staging(spark, data_dir)
    logdata = _fingerprint_columns(logdata, ["location", "useragent"])
    trimmed_match_df = songplay_rows(
        logdata, songs, ignore_trailing_spaces=True, broadcast_hits=True
    )
    if Warehouse(spark, data_dir).exists():
        exact_match_df = _fingerprint_columns(
            read_songplays(spark, data_dir, omit=()), LONG_TEXT_COLUMNS
        )
    else:
        exact_match_df = songplay_rows(logdata, songs, broadcast_hits=True)
    return compare_facts(trimmed_match_df, exact_match_df)


def _fingerprint_columns(df: DataFrame, column_pair: Sequence[str]) -> DataFrame:
    """Replace two long columns used only for comparison with the halves of their fingerprint."""
    return df.withColumns(dict(zip(column_pair, fingerprint(column_pair), strict=True)))
