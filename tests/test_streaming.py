"""Test that streams match batch results regardless of event order, batch boundaries and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starmart.functions.times import HOUR_MS
from starmart.schemas import LOGDATA_SCHEMA
from starmart.sources.path_map import read_path_map
from starmart.sources.records import stream_lines
from starmart.storage.ledger import Ledger
from starmart.storage.warehouse import Warehouse
from starmart.streaming.lateness import LateEventRouter, stream_late_event_routing
from starmart.streaming.loading import LogIngest, SongplayLoad
from starmart.streaming.plan_changes import PlanChanges
from starmart.streaming.traffic import HourlyTraffic, TrendingSongs
from starmart.streaming.users import PlaysBeforeUpgrade, UserSessions
from tests.support import (
    NOON_MS,
    assert_same_rows,
    list_data_files,
    run_sql_definition,
    make_event,
    create_df,
    make_json_source_settings,
    to_epoch_millis,
    collect_rows,
    read_table_as_dicts,
    write_json_lines,
    write_rows,
)

STREAMS = {
    "stream_songplays": (SongplayLoad, "logdata", "songplay_rows"),
    "stream_listening_sessions": (UserSessions, "logdata", None),
    "stream_plan_changes": (PlanChanges, "logdata", None),
    "stream_plays_before_upgrade": (PlaysBeforeUpgrade, "logdata", None),
    "stream_hourly_traffic": (HourlyTraffic, "log_batches", None),
    "stream_trending_songs": (TrendingSongs, "log_batches", None),
}


def write_stream_batch(
    input_dir: Path, table: str, file_no: int, rows: list[dict]
) -> None:
    write_rows(input_dir / f"{table}.parquet/{file_no}.parquet", table, rows)


def crash_after(monkeypatch, target_cls: type, method_name: str, run_stream) -> None:
    """Fail the stream after ``method_name`` completes but before Spark commits the micro-batch."""
    original = getattr(target_cls, method_name)

    def call_then_fail(*args):
        original(*args)
        raise OSError("the machine went away")

    with monkeypatch.context() as patch:
        patch.setattr(target_cls, method_name, call_then_fail)
        with pytest.raises(StreamingQueryException, match="the machine went away"):
            run_stream()


def process(job, batch_id: int, events: list[dict]) -> list[tuple]:
    job.process(job.prepare(create_df(job.spark, LOGDATA_SCHEMA, events)), batch_id)
    return sorted(collect_rows(job.result()))


def test_late_events_insert_update_and_retract_plan_changes(spark, tmp_path):
    def make_events(level: str, *timestamps: int) -> list[dict]:
        return [make_event(level=level, ts=ts) for ts in timestamps]

    job = PlanChanges(spark, str(tmp_path))
    upgrade = (7, 50, 40, "free", "paid")
    assert process(
        job, 0, make_events("free", 10, 20, 30, 40) + make_events("paid", 50)
    ) == [upgrade]
    revised_changes = [
        (7, 25, 20, "free", "paid"),
        (7, 30, 25, "paid", "free"),
        upgrade,
    ]
    assert process(job, 1, make_events("paid", 25)) == revised_changes
    assert process(job, 2, make_events("paid", 60, 70, 55)) == revised_changes
    assert process(job, 3, make_events("paid", 30, 40)) == revised_changes[:1]
    temporary_downgrade = [(7, 57, 55, "paid", "free"), (7, 60, 57, "free", "paid")]
    assert (
        process(job, 4, make_events("free", 57))
        == revised_changes[:1] + temporary_downgrade
    )


def test_late_event_merges_sessions_across_midnight(spark, tmp_path):
    midnight = to_epoch_millis("2024-11-05 00:00")
    gap_ms = HOUR_MS // 2
    job = UserSessions(spark, str(tmp_path))
    assert (
        len(
            process(
                job,
                0,
                [make_event(ts=midnight - gap_ms), make_event(ts=midnight + gap_ms)],
            )
        )
        == 2
    )
    merged_sessions = process(job, 1, [make_event(ts=midnight, page="Home")])
    assert merged_sessions == [(7, midnight - gap_ms, midnight + gap_ms, 3, 2)]


def test_late_play_is_attributed_to_next_day_upgrade(spark, tmp_path):
    midnight = to_epoch_millis("2024-11-05 00:00")
    job = PlaysBeforeUpgrade(spark, str(tmp_path))
    upgrade = make_event(ts=midnight, page="Submit Upgrade")
    assert process(job, 0, [upgrade, make_event(ts=midnight)]) == [
        (7, midnight, None, None, None)
    ]
    attributions = process(job, 1, [make_event(ts=midnight - 1)])
    assert attributions == [(7, midnight, midnight - 1, "Band", "Tune")]


@pytest.mark.parametrize(
    ("kind", "table"),
    [
        (UserSessions, "daily_visits"),
        (PlaysBeforeUpgrade, "links"),
        (PlanChanges, "runs"),
        (HourlyTraffic, "totals"),
        (TrendingSongs, "charts"),
    ],
)
def test_micro_batch_reads_and_writes_only_affected_data(
    spark, tmp_path, monkeypatch, kind, table
):
    def apply_batch(batch_id: int, events: list[dict]) -> list[str]:
        files_before = list_data_files(tmp_path)
        job.process(job.prepare(create_df(spark, LOGDATA_SCHEMA, events)), batch_id)
        return list(map(str, list_data_files(tmp_path) - files_before))

    job = kind(spark, str(tmp_path))
    history = [
        make_event(
            userid=user_id, ts=NOON_MS + weeks * 168 * HOUR_MS + offset_ms, page=page
        )
        for user_id in "78"
        for weeks in (-1, 0, 1)
        for offset_ms, page in enumerate(["NextSong", "Submit Upgrade"])
    ]
    apply_batch(0, history)
    assert apply_batch(1, history) == []

    days_read = set()
    original_read_days = Ledger.read_days
    monkeypatch.setattr(
        Ledger,
        "read_days",
        lambda ledger, days: days_read.update(days) or original_read_days(ledger, days),
    )
    late_event = make_event(ts=NOON_MS - 1, level="paid")
    written_files = [
        file for file in apply_batch(2, [late_event]) if f"/{table}/" in file
    ]
    assert {str(day) for day in days_read} <= {"2024-11-03", "2024-11-04", "2024-11-05"}
    if "user_id" in (updated_df := spark.read.parquet(*written_files)).columns:
        assert {row.user_id for row in updated_df.collect()} == {
            7
        } and updated_df.count() <= 3
    else:
        assert all("utc_day=2024-11-04" in file for file in written_files)


def test_closed_hours_stay_final_across_split_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rows = read_table_as_dicts(awkward_dir, "log_batches")
    router = LateEventRouter(spark, str(tmp_path / "late_event_routing"))

    def run_stream(finished: bool = False):
        return stream_late_event_routing(
            spark, str(tmp_path / "inbox"), str(tmp_path), finished
        )

    closed_files: set[Path] = set()
    for batch_no in sorted({row["batch_no"] for row in rows}):
        batch_rows = [row for row in rows if row["batch_no"] == batch_no]
        write_stream_batch(
            tmp_path / "inbox", "log_batches", 2 * batch_no, batch_rows[::2]
        )
        crash_after(monkeypatch, LateEventRouter, "process", run_stream)
        write_stream_batch(
            tmp_path / "inbox", "log_batches", 2 * batch_no + 1, batch_rows[1::2]
        )
        hourly_counts = collect_rows(run_stream(finished=batch_no == 5))
        assert closed_files <= list_data_files(router.closed_hours.location)
        closed_files = list_data_files(router.closed_hours.location)

    assert_same_rows(
        hourly_counts, run_sql_definition(awkward_dir, "stream_late_event_routing")
    )
    expected_closed = [
        (hour, n_on_time)
        for hour, n_on_time, _, is_closed in hourly_counts
        if is_closed and n_on_time
    ]
    assert_same_rows(router.closed_hours.read(), expected_closed)
    assert (
        router.late_rows.read().count()
        == sum(n_late for _, _, n_late, _ in hourly_counts)
        > 0
    )


def test_each_log_line_is_ingested_exactly_once(spark, tmp_path, monkeypatch):
    settings = make_json_source_settings(tmp_path)
    path_map = read_path_map(spark, settings.log_path_map, LOGDATA_SCHEMA)

    def run_stream():
        job = LogIngest(spark, settings.warehouse, path_map)
        return job.catch_up(stream_lines(spark, settings.log_data))

    # The malformed line is synthetic test data.
    lines = [make_event(), "", "{broken", make_event()]
    write_json_lines(tmp_path / "log/1.json", *lines)
    crash_after(monkeypatch, LogIngest, "process", run_stream)
    write_json_lines(tmp_path / "log/deeper/2.json", *lines)
    crash_after(monkeypatch, Warehouse, "begin_load", run_stream)
    assert_same_rows(
        run_stream().select("outcome", "n_lines"), [("accepted", 4), ("malformed", 2)]
    )
    rejects_df = Warehouse(spark, settings.warehouse).read_rejects("logdata")
    assert collect_rows(rejects_df.select("line_no", "body")) == [(3, "{broken")] * 2
