"""Audit what the warehouse does not enforce: key integrity, column values and row counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StringType, StructField

from starmart.functions.aggregates import sum_or_zero
from starmart.functions.events import is_play, user_id
from starmart.functions.fingerprints import fingerprint
from starmart.functions.times import event_date, play_date
from starmart.functions.values import any_null, is_blank
from starmart.operators.frames import union_all
from starmart.plans.star import read_songplays, read_star_schema
from starmart.schemas import DIMENSIONS, SONGPLAY_ID, STAGING_TABLES, is_text
from starmart.sources.inputs import read_input
from starmart.storage.fact_table import generate_surrogate_key
from starmart.storage.scratch import materialize

# The fact table's primary key and each dimension's join key.
STAR_KEYS = {
    "songplays": [SONGPLAY_ID],
    "users": ["user_id", "level"],
    "song": ["song_id"],
    "artist": ["artist_id"],
    "time": ["start_time"],
}


def audit_key(table_name: str, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of a table's null, distinct and duplicate keys."""
    is_null = any_null(key_columns)
    row_count = F.col("count")
    key_counts = df.groupBy(*key_columns).count()
    return key_counts.select(
        F.lit(table_name).alias("table_name"),
        sum_or_zero(row_count).alias("n_rows"),
        sum_or_zero(F.when(is_null, row_count)).alias("n_null_keys"),
        F.count_if(~is_null).alias("n_keys"),
        F.count_if(~is_null & (row_count > 1)).alias("n_repeated_keys"),
        F.coalesce(F.max(F.when(~is_null, row_count)), F.lit(0)).alias(
            "max_rows_per_key"
        ),
    )


def audit_star_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Audit key uniqueness in all five star schema tables."""
    return union_all(
        audit_key(name, tables[name], key_columns)
        for name, key_columns in STAR_KEYS.items()
    )


def audit_star_joins(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the fact rows that an inner join to each dimension would drop or duplicate.

    Both sides are pre-aggregated by join key, so the audit's cost is independent of join fan-out.
    """
    foreign_keys = {
        "user_id": F.col("sp_user_id").cast("int"),
        "level": F.col("sp_level"),
        "song_id": F.col("sp_song_id"),
        "artist_id": F.col("sp_artist_id"),
        "start_time": F.col("sp_start_time"),
    }
    fact_df = materialize(
        tables["songplays"].withColumns(foreign_keys).select(*foreign_keys)
    )
    n_plays = F.col("plays")
    n_matches = F.col("partners")

    def audit_join(dimension: str) -> DataFrame:
        join_key = STAR_KEYS[dimension]
        dimension_counts = (
            tables[dimension].groupBy(*join_key).agg(F.count("*").alias("partners"))
        )
        joined_df = (
            fact_df.groupBy(*join_key)
            .agg(F.count("*").alias("plays"))
            .join(dimension_counts, join_key, "left")
        )
        return joined_df.select(
            F.lit(dimension).alias("dimension"),
            sum_or_zero(n_plays).alias("n_plays"),
            sum_or_zero(F.when(any_null(join_key), n_plays)).alias("n_null_keys"),
            sum_or_zero(
                F.when(~any_null(join_key) & n_matches.isNull(), n_plays)
            ).alias("n_orphans"),
            sum_or_zero(F.when(n_matches > 1, n_plays)).alias("n_multiplied"),
            sum_or_zero(n_plays * n_matches).alias("n_joined"),
        )

    return union_all(map(audit_join, DIMENSIONS))


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Profile string and numeric columns: nulls, exact distinct counts, blanks, bytes and ranges.

    The table is scanned once and unpivoted to one row per cell. Equal values are aggregated before
    the shuffle, so low-cardinality columns cost almost nothing.
    """
    fields = list(enumerate(df.schema))
    unpivoted_df = df.select(
        F.inline(
            F.array(
                *(_build_cell_struct(position, field) for position, field in fields)
            )
        )
    )
    is_null = (
        F.col("text").isNull() & F.col("integer").isNull() & F.col("real").isNull()
    )
    numeric_value = F.coalesce("real", F.col("integer").cast("double"))
    row_count = F.col("count")
    column_stats = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy("position")
        .agg(
            sum_or_zero(row_count).alias("n_rows"),
            sum_or_zero(F.when(is_null, row_count)).alias("n_nulls"),
            F.count_if(~is_null).alias("n_distinct"),
            sum_or_zero(F.when(is_blank("text"), row_count)).alias("n_blank"),
            F.max(F.octet_length("text")).alias("max_bytes"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
    column_names = F.posexplode(F.lit(df.columns)).alias("position", "column_name")
    columns_df = df.sparkSession.range(1).select(
        F.lit(table_name).alias("table_name"), column_names
    )
    is_text_column = F.col("position").isin(
        [position for position, field in fields if is_text(field)]
    )
    return (
        columns_df.join(column_stats, "position", "left")
        .fillna(0, ["n_rows", "n_nulls", "n_distinct", "n_blank"])
        .withColumn("n_blank", F.when(is_text_column, F.col("n_blank")))
        .drop("position")
    )


def _build_cell_struct(position: int, field: StructField) -> Column:
    def cast_or_null(source_type: type, target_type: str) -> Column:
        value = (
            F.col(field.name)
            if isinstance(field.dataType, source_type)
            else F.lit(None)
        )
        return value.cast(target_type)

    return F.struct(
        F.lit(position).alias("position"),
        cast_or_null(StringType, "string").alias("text"),
        cast_or_null(IntegralType, "bigint").alias("integer"),
        cast_or_null(FractionalType, "double").alias("real"),
    )


def reconcile_plays(logdata: DataFrame, songplays: DataFrame) -> DataFrame:
    """Reconcile daily counts of logged plays against fact rows.

    ``drift`` is the difference left after excluding plays without a user and exact duplicates:
    rows added by ambiguous matches minus rows lost to deduplicating plays within the same second.
    """
    has_user = F.col("has_user")
    row_count = F.col("count")
    log_counts = (
        logdata.filter(is_play())
        .groupBy("ts", user_id().isNotNull().alias("has_user"), *fingerprint())
        .count()
        .groupBy(event_date().alias("play_date"))
        .agg(
            sum_or_zero(row_count).alias("n_logged"),
            sum_or_zero(F.when(~has_user, row_count)).alias("n_without_user"),
            sum_or_zero(F.when(has_user, row_count - 1)).alias("n_repeats"),
        )
    )
    fact_counts = songplays.groupBy(play_date().alias("play_date")).agg(
        F.count("*").alias("n_fact"),
        F.count_if(F.col("sp_song_id").isNull()).alias("n_without_song"),
    )
    n_expected = F.col("n_logged") - F.col("n_without_user") - F.col("n_repeats")
    return (
        log_counts.join(fact_counts, "play_date", "left")
        .fillna(0)
        .withColumn("drift", F.col("n_fact") - n_expected)
    )


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate keys in the fact table and the four dimensions."""
    tables = read_star_schema(spark, data_dir)
    fact_df = tables["songplays"]
    if SONGPLAY_ID not in fact_df.columns:
        fact_df = fact_df.withColumn(SONGPLAY_ID, generate_surrogate_key(above=0))
    return audit_star_keys({**tables, "songplays": fact_df})


def star_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity and join fan-out between the fact table and each dimension."""
    return audit_star_joins(read_star_schema(spark, data_dir))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the staging tables, to help choose data types and limits."""
    return union_all(
        profile_columns(name, read_input(spark, data_dir, name))
        for name in STAGING_TABLES
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of plays that were filtered, deduplicated, fanned out or unmatched."""
    return reconcile_plays(
        read_input(spark, data_dir, "logdata"), read_songplays(spark, data_dir)
    )
