"""Entity resolution and master records for the catalogue's conflicting artist data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import arg_max, sum_or_zero
from starmart.functions.values import normalize_text, is_blank
from starmart.operators.components import find_component_roots
from starmart.operators.joins import lookup_join
from starmart.sources.inputs import read_input


def build_master_records(songs: DataFrame) -> DataFrame:
    """Build one record per artist id with its most frequent name, location and coordinates.

    Each attribute's mode is computed independently over distinct catalogue rows. Blank strings
    and incomplete coordinate pairs are ignored.
    """

    def null_if_blank(column: str) -> Column:
        return F.when(~is_blank(column), F.col(column))

    latitude = F.col("artist_latitude")
    longitude = F.col("artist_longitude")
    coordinates = F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    attributes = {
        "name": null_if_blank("artist_name"),
        "location": null_if_blank("artist_location"),
        "home": F.when(latitude.isNotNull() & longitude.isNotNull(), coordinates),
    }
    value_counts = (
        songs.dropna(subset="artist_id")
        .distinct()
        .withColumns(attributes)
        .groupingSets(
            [["artist_id", attribute] for attribute in attributes],
            "artist_id",
            *attributes,
        )
        .agg(F.count("*").alias("votes"), (F.grouping("name") == 0).alias("on_name"))
    )
    return (
        value_counts.groupBy("artist_id")
        .agg(
            *(
                arg_max(F.col(attribute), F.col("votes")).alias(attribute)
                for attribute in attributes
            ),
            sum_or_zero(F.when(F.col("on_name"), F.col("votes"))).alias("n_records"),
        )
        .select("artist_id", "name", "location", "home.*", "n_records")
    )


def cluster_artist_ids(songs: DataFrame) -> DataFrame:
    """Cluster artist ids connected by shared names, ignoring case and surrounding spaces.

    For each name, ids are linked to the minimum id rather than pairwise, so a name shared by many
    ids adds only one edge per id.
    """
    songs_with_artist = songs.dropna(subset="artist_id")
    artist_names = (
        songs_with_artist.select(
            "artist_id", normalize_text("artist_name").alias("name")
        )
        .filter(F.col("name") != "")
        .distinct()
    )
    min_ids = artist_names.groupBy("name").agg(F.min("artist_id").alias("first_id"))
    edges = lookup_join(artist_names, min_ids, ["name"]).select("artist_id", "first_id")
    roots = find_component_roots(edges).toDF("artist_id", "cluster_id")
    cluster_sizes = roots.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = (
        songs_with_artist.select("artist_id")
        .distinct()
        .join(roots, "artist_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "artist_id"))
    )
    return lookup_join(members, cluster_sizes, ["cluster_id"], "left").fillna(
        1, "cluster_size"
    )


def artist_master_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one record per artist, so joins from plays do not fan out."""
    return build_master_records(read_input(spark, data_dir, "songs"))


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists that are listed under multiple ids and spellings."""
    return cluster_artist_ids(read_input(spark, data_dir, "songs"))
