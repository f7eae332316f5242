"""Profile the JSON keys in the source data and flag those the load silently ignores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import LOGDATA_SCHEMA, SONGS_SCHEMA
from starmart.sources.inputs import get_input_location, read_input
from starmart.sources.path_map import JsonPath, build_default_path_map, read_path_map


def profile_raw_keys(
    records: DataFrame, target: str, path_map: Mapping[str, JsonPath]
) -> DataFrame:
    """Count the raw records and files that contain each top-level JSON key.

    ``status`` is loaded, wrong_case or unknown. A key in the wrong case loads as null, so the
    record is rejected only if that column is required.
    """
    expected_keys = [path[0] for path in path_map.values()]
    key = F.col("json_key")
    status = (
        F.when(key.isin(expected_keys), "loaded")
        .when(F.lower(key).isin([name.lower() for name in expected_keys]), "wrong_case")
        .otherwise("unknown")
    )
    exploded_keys = F.explode(F.array_distinct(F.json_object_keys("body")))
    return (
        records.select("file_path", exploded_keys.alias("json_key"))
        .groupBy(F.lit(target).alias("target"), key, status.alias("status"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("file_path").alias("n_files"),
        )
    )


def raw_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw JSON keys to detect schema drift, such as fields added or renamed upstream."""
    log_path_map = read_path_map(
        spark, get_input_location(data_dir, "log_jsonpaths"), LOGDATA_SCHEMA
    )
    log_profile = profile_raw_keys(
        read_input(spark, data_dir, "log_lines"), "logdata", log_path_map
    )
    songs_profile = profile_raw_keys(
        read_input(spark, data_dir, "song_files"),
        "songs",
        build_default_path_map(SONGS_SCHEMA),
    )
    return log_profile.unionByName(songs_profile)
