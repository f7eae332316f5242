"""Estimate a song's release year from other songs by the same artist."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.analytics.catalogue import min_known_year
from starmart.functions.values import normalize_text
from starmart.operators.joins import lookup_join
from starmart.sources.inputs import read_input
from starmart.storage.scratch import materialize

# Smoothing weight, in songs, of the coarser estimate when combined with a finer group's years.
PRIOR_SONGS = 0.1


def estimate_years(songs: DataFrame) -> DataFrame:
    """Return each song id with its ``known_year``, if any, and an ``estimated_year``.

    The estimate starts from the catalogue's mean year and is refined by artist name, then by
    artist id. All three means are leave-one-out, so the error on songs with a known year is a
    leakage-free estimate of the error on the rest.
    """
    catalogue = materialize(
        songs.dropna(subset="song_id")
        .groupBy("song_id")
        .agg(
            min_known_year().alias("known_year"),
            F.min(F.nullif(normalize_text("artist_name"), F.lit(""))).alias("name"),
            F.min("artist_id").alias("artist_id"),
        )
    )
    year_totals = F.struct(
        F.sum("known_year").alias("sum"), F.count("known_year").alias("count")
    )
    global_totals = catalogue.agg(year_totals).scalar()
    estimates = catalogue.withColumn(
        "estimated_year", F.try_divide(*_leave_one_out_totals(global_totals))
    )
    for group_key in ("name", "artist_id"):
        dated_songs = catalogue.dropna(subset=[group_key, "known_year"])
        others_sum, others_count = _leave_one_out_totals(F.col("years"))
        prior = F.col("estimated_year")
        correction = (others_sum - others_count * prior) / (others_count + PRIOR_SONGS)
        estimates = (
            lookup_join(
                estimates,
                dated_songs.groupBy(group_key).agg(year_totals.alias("years")),
                [group_key],
                "left",
            )
            .withColumn("estimated_year", prior + F.coalesce(correction, F.lit(0.0)))
            .drop("years")
        )
    return estimates.select("song_id", "known_year", "estimated_year")


def _leave_one_out_totals(totals: Column) -> tuple[Column, Column]:
    own_year = F.col("known_year")
    return totals["sum"] - F.coalesce(own_year, F.lit(0)), totals[
        "count"
    ] - own_year.isNotNull().cast("int")


def release_year_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every song's release year, to impute the years missing from the catalogue."""
    return estimate_years(read_input(spark, data_dir, "songs"))
