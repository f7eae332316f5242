"""Test query plan properties that matter on a large cluster, using scaled-down thresholds."""

import re

import pytest
from pyspark.sql import functions as F

from starmart.analytics.sessions import session_summary
from starmart.analytics.subscriptions import find_level_change_candidates
from starmart.operators.activity import get_user_events
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_n_per_group, with_row_number
from starmart.plans.questions import busiest_hours
from starmart.plans.star import (
    prepare_catalogue_for_join,
    extract_plays,
    match_plays,
    select_recordings,
)
from starmart.schemas import LOGDATA_SCHEMA, SONGS_SCHEMA
from starmart.sources.inputs import stream_input
from starmart.storage.fact_table import FactTable
from starmart.streaming.traffic import HourlyTraffic
from tests.support import (
    NOON_MS,
    configured,
    list_data_files,
    make_event,
    create_df,
    get_physical_plan,
    make_song,
)

N_ROWS = 90_000
# Disable auto-broadcast and coalescing, and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.minPartitionNum": "32",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def hot_log(spark):
    """Return one day of skewed plays, a third of which share the same song, user and session."""
    is_hot_key = F.col("id") % 3 == 0
    overrides = {
        "ts": NOON_MS - 40_000_000 + F.col("id") * 900,
        "song": F.when(is_hot_key, "Tune").otherwise(F.col("id").cast("string")),
        "userid": F.when(is_hot_key, "7").otherwise(F.col("id").cast("string")),
    }
    columns = {name: F.lit(value) for name, value in make_event().items()} | overrides
    return spark.range(0, N_ROWS, 1, 8).withColumns(columns).to(LOGDATA_SCHEMA)


def get_max_partition_size(df) -> int:
    sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(df.columns[-1])
    )
    return max(size for _, size, _ in sizes_df.collect())


def test_hot_song_key_triggers_skew_join(spark, hot_log):
    songplays_df = match_plays(
        extract_plays(hot_log),
        select_recordings(create_df(spark, SONGS_SCHEMA, [make_song()])).distinct(),
    )
    counts_df = songplays_df.agg(F.count("*"), F.count("sp_song_id"))
    assert counts_df.collect() == [(N_ROWS, N_ROWS // 3)]
    assert "skew=true" in get_physical_plan(counts_df)


def test_catalogue_over_text_size_limit_is_not_broadcast(spark, hot_log, monkeypatch):
    monkeypatch.setattr("starmart.plans.star.MAX_BROADCAST_TEXT", 1000)
    catalogue_dfs = (
        create_df(spark, SONGS_SCHEMA, [make_song(title="x" * size)])
        for size in (10, 1000)
    )
    joined_dfs = (
        match_plays(extract_plays(hot_log), prepare_catalogue_for_join(df))
        for df in catalogue_dfs
    )
    assert ["Broadcast" in get_physical_plan(df) for df in joined_dfs] == [True, False]


def test_lookup_join_to_aggregate_splits_skewed_partition(hot_log):
    joined_df = lookup_join(hot_log, hot_log.groupBy("userid").count(), ["userid"])
    summary_df = (
        joined_df.groupBy("userid")
        .agg(F.max(F.col("ts") + F.col("count")))
        .filter("userid > 0")
    )
    summary_df.collect()
    assert "skew=true" in get_physical_plan(summary_df)


def test_level_history_shuffles_and_sorts_events_once(hot_log):
    candidates_df = find_level_change_candidates(get_user_events(hot_log))
    assert [
        get_physical_plan(candidates_df).count(operator)
        for operator in ("Exchange", "Window ")
    ] == [1, 1]
    assert candidates_df.filter("user_id = 7").count() == 24


def test_large_day_partition_is_written_by_multiple_tasks(spark, hot_log, tmp_path):
    songplays_df = match_plays(
        extract_plays(hot_log), select_recordings(create_df(spark, SONGS_SCHEMA, []))
    )
    fact_table = FactTable(spark, str(tmp_path / "songplays"))
    fact_table.replace(songplays_df)
    assert len(list_data_files(tmp_path / "songplays/utc_day=2024-11-04")) >= 8
    assert fact_table.read().select("sp_songplay_id").distinct().count() == N_ROWS


def test_stream_writes_large_day_partition_with_multiple_tasks(
    spark, hot_log, tmp_path
):
    hot_log.write.parquet(str(tmp_path / "logdata.parquet"))
    job = HourlyTraffic(spark, str(tmp_path / "traffic"))
    totals_df = job.catch_up(stream_input(spark, str(tmp_path), "logdata"))
    assert totals_df.agg(F.sum("n_events")).first()[0] == N_ROWS
    assert len(list_data_files(job.ledger.location)) >= 8


def test_top_n_applies_partial_limit_before_shuffle(hot_log):
    plan = get_physical_plan(top_n_per_group(hot_log, ["userid"], ["ts"], 3))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_row_numbering_does_not_reshuffle_sorted_rows(hot_log):
    plan = get_physical_plan(with_row_number(hot_log.select("ts"), ["ts"]))
    assert re.search(r"BroadcastHashJoin.*\n.*FileScan", plan)


def test_reports_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(busiest_hours(spark, sample_dir))
    assert "EqualTo(page,NextSong)" in plan
    assert not re.search("firstname|registration|artist_location", plan)


@pytest.mark.parametrize("job", [busiest_hours, session_summary])
def test_unused_text_columns_are_not_shuffled(spark, sample_dir, job):
    shuffles = re.findall(
        "Exchange hashpartitioning.*", get_physical_plan(job(spark, sample_dir))
    )
    assert shuffles and not any(
        "useragent" in line or "user_agent" in line for line in shuffles
    )
