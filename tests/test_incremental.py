"""Test that incremental loads are idempotent, recover from failures and write only what changed."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart.incremental import facts
from starmart.incremental.compaction import compact_partitions, fact_compaction
from starmart.incremental.daily_totals import DailyTotals
from starmart.incremental.deliveries import BatchCheckpoint
from starmart.incremental.facts import incremental_fact_load
from starmart.jobs import JOBS
from starmart.operators import joins
from starmart.plans.build import extend_fact
from starmart.schemas import LOGDATA_SCHEMA, SONGS_SCHEMA
from starmart.storage.fact_table import FactTable
from tests.support import (
    NOON_MS,
    assert_same_rows,
    list_data_files,
    dying_in_rewrite_of,
    make_event,
    create_df,
    to_epoch_millis,
    collect_rows,
    make_song,
    read_table_as_dicts,
    write_tables,
)

TABLES = ["logdata", "songs", "log_batches", "song_batches"]


def copy_data_up_to_batch(data_dir: str, target_dir: Path, last_batch_no: int) -> str:
    """Copy the log and song tables, excluding batches after ``last_batch_no``."""
    filtered_tables = {
        name: [
            row
            for row in read_table_as_dicts(data_dir, name)
            if row.get("batch_no", 0) <= last_batch_no
        ]
        for name in TABLES
    }
    return write_tables(target_dir, **filtered_tables)


@pytest.mark.parametrize(
    "name", ["users_current_upsert", "song_dimension_merge", "artist_history_merge"]
)
def test_upsert_writes_only_keys_in_batch(spark, tmp_path, name):
    input_dir = write_tables(
        tmp_path / "in",
        logdata=[make_event(userid=str(n)) for n in range(50)],
        songs=[make_song(song_id=f"S{n}", artist_id=f"A{n}") for n in range(50)],
        log_batches=[make_event(batch_no=1, level="paid")],
        song_batches=[make_song(batch_no=1, record_id=1, artist_location="Town")],
    )
    assert JOBS[name](spark, input_dir, str(tmp_path / "out")).count() >= 50
    written_files = tmp_path.glob("out/*/load_no=2/*.parquet")
    assert 1 <= sum(pq.read_metadata(file).num_rows for file in written_files) <= 2


def test_reports_interrupted_and_late_arriving_batches(spark, tmp_path, monkeypatch):
    def load_batches(*batch_numbers: int):
        batches = [
            make_event(batch_no=batch_no, userid=str(batch_no))
            for batch_no in batch_numbers
        ]
        input_dir = write_tables(
            tmp_path / f"in{len(batch_numbers)}",
            logdata=[make_event()],
            log_batches=batches,
        )
        return incremental_fact_load(spark, input_dir, str(tmp_path / "out"))

    def extend_then_fail(*args):
        extend_fact(*args)
        raise OSError("the machine went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(facts, "extend_fact", extend_then_fail)
        load_batches(2)
    assert_same_rows(
        load_batches(1, 2).select("batch_no", "sp_user_id"), [(1, "1"), (2, "2")]
    )


def test_batch_is_pending_until_applied(spark, tmp_path):
    batches_df = create_df(spark, "batch_no int", zip([5, -1, 0, 0]))
    for batch_no, _ in BatchCheckpoint(spark, str(tmp_path)).pending(batches_df):
        if batch_no == 5:
            break
    assert [
        batch_no
        for batch_no, _ in BatchCheckpoint(spark, str(tmp_path)).pending(batches_df)
    ] == [5]
    assert not list(BatchCheckpoint(spark, str(tmp_path)).pending(batches_df))


def test_rewrites_only_partitions_with_new_events(spark, tmp_path):
    monday, tuesday, wednesday = (
        make_event(ts=to_epoch_millis(f"2024-11-0{day} 12:00")) for day in (4, 5, 6)
    )
    totals = DailyTotals(spark, str(tmp_path))
    totals.rebuild(create_df(spark, LOGDATA_SCHEMA, [monday, tuesday, wednesday]))
    files_before = list_data_files(totals.table.location)
    totals.apply(
        create_df(spark, LOGDATA_SCHEMA, [monday, tuesday | {"auth": None}]), batch_no=1
    )
    changed_files = list_data_files(totals.table.location) ^ files_before
    assert {file.parent.name for file in changed_files} == {"utc_day=2024-11-05"}


def test_daily_totals_raise_on_out_of_range_timestamp(spark, tmp_path):
    with pytest.raises(Exception, match="outside the years 1 to 9999"):
        DailyTotals(spark, str(tmp_path)).rebuild(
            create_df(spark, LOGDATA_SCHEMA, [make_event(ts=10**15)])
        )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_deduplicates_redelivered_events(spark, tmp_path, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", broadcast_limit)
    events = [make_event(), make_event(song=None, location=None), make_event(userid="")]
    fact = FactTable(spark, str(tmp_path / "songplays"))
    for batch in (
        events,
        [*events, make_event(ts=NOON_MS + 999), make_event(ts=NOON_MS + 1000)],
    ):
        extend_fact(
            fact,
            create_df(spark, LOGDATA_SCHEMA, batch),
            create_df(spark, SONGS_SCHEMA, [make_song()]),
        )
    assert_same_rows(fact.read().select("sp_song_id"), [("S1",), ("S1",), (None,)])
    assert fact.set_aside.read().count() == 1


def test_compaction_merges_small_files_and_preserves_rows(spark, awkward_dir, tmp_path):
    fact = FactTable(spark, str(tmp_path / "songplays"))
    assert compact_partitions(fact).isEmpty()
    incremental_fact_load(spark, awkward_dir, str(tmp_path))
    rows = collect_rows(fact.read())
    files = list_data_files(fact.location)
    compact_partitions(fact, small_file_bytes=10)
    assert list_data_files(fact.location) == files

    report = collect_rows(fact_compaction(spark, awkward_dir, str(tmp_path)))
    assert_same_rows(fact.read(), rows)
    _, n_rows, files_before, files_after = zip(*report)
    assert (sum(n_rows), sum(files_before), set(files_after)) == (
        len(rows),
        len(files),
        {1},
    )
    assert (
        0
        < len(files & list_data_files(fact.location))
        == files_before.count(1)
        < len(report)
    )


def test_failed_compaction_preserves_rows_and_completes_on_next_write(spark, tmp_path):
    fact = FactTable(spark, str(tmp_path / "songplays"))
    songs_df = create_df(spark, SONGS_SCHEMA, [])
    for batch in ([make_event(), make_event(ts=0)], [make_event(userid="8")]):
        extend_fact(fact, create_df(spark, LOGDATA_SCHEMA, batch), songs_df)
    rows = collect_rows(fact.read())
    with dying_in_rewrite_of("songplays"):
        compact_partitions(fact)
    assert_same_rows(fact.read(), rows)
    extend_fact(
        fact,
        create_df(spark, LOGDATA_SCHEMA, [make_event(), make_event(userid="9")]),
        songs_df,
    )
    assert_same_rows(fact.read().filter("sp_user_id != '9'"), rows)
    assert len(list_data_files(tmp_path)) == 3
