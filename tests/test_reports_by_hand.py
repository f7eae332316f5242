"""Test reports and audits on small inputs with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from starmart.functions.times import HOUR_MS
from starmart.jobs import JOBS
from starmart.plans.build import build_star
from starmart.schemas import LOGDATA_SCHEMA, SONGPLAYS_SCHEMA, SONGS_SCHEMA
from starmart.storage.warehouse import Warehouse
from tests.support import (
    NOON_MS,
    assert_same_rows,
    make_event,
    create_df,
    make_song,
    write_tables,
)

DAY = date(2024, 11, 4)
DAY_SECONDS = 86_400


def make_event_at(seconds: float, **overrides) -> dict:
    return make_event(ts=NOON_MS + int(1000 * seconds), **overrides)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, logdata: list[dict], **other_tables: list[dict]):
        return JOBS[name](
            spark, write_tables(tmp_path / name, logdata=logdata, **other_tables)
        )

    return run_report


def test_play_ends_after_its_duration_or_at_next_play(report):
    # User 7 plays from 0 to 10 and 10 to 20, user 8 from 5 to 15, user 9 from 15, user 6 from 16.
    events = [
        make_event_at(0, length=100.0),
        make_event_at(10, length=10.0),
        make_event_at(5, userid="8", length=10.9),
    ]
    events += [
        make_event_at(15, userid="9"),
        make_event_at(16, userid="6"),
        make_event_at(6, userid="5", length=0.5),
        make_event_at(6, userid=""),
    ]
    assert_same_rows(
        report("peak_concurrent_plays", events), [(DAY, 5, 3, NOON_MS + 16_000)]
    )


def test_session_overlap_uses_inclusive_bounds(report):
    intervals = {1: (0, 10), 2: (10, 20), 3: (10, 10), 4: (21, 30)}
    events = [
        make_event_at(second, sessionid=session_id)
        for session_id, bounds in intervals.items()
        for second in bounds
    ]
    events += [make_event_at(0, userid="8"), make_event_at(1, userid="8", sessionid=2)]
    assert_same_rows(
        report("overlapping_sessions", events), [(7, 4, 3, 3, NOON_MS + 10_000)]
    )


def test_play_under_half_of_song_length_counts_as_skip(report):
    events = [make_event_at(second, length=100.0) for second in (0, 0, 49, 99, 300)] + [
        make_event_at(1, sessionid=2)
    ]
    assert_same_rows(
        report("song_skip_rates", events), [("Band", "Tune", 5, 3, 1, 1 / 3)]
    )


def test_funnel_counts_only_steps_completed_in_order(report):
    events = [
        make_event_at(0),
        make_event_at(10, page="Upgrade"),
        make_event_at(15, page="Submit Upgrade"),
        make_event_at(15.5, level="paid"),
    ]
    events += [
        make_event_at(0, userid="8"),
        make_event_at(30, userid="8", page="Upgrade"),
    ]
    events += [make_event_at(30, userid="8", page="Submit Upgrade")]
    events += [
        make_event_at(5, userid="9"),
        make_event_at(0, userid="9", page="Upgrade"),
        make_event_at(0, userid="6", level="paid"),
    ]
    expected = [
        (1, 3, None, None),
        (2, 2, 2 / 3, 20.0),
        (3, 1, 0.5, 5.0),
        (4, 1, 1.0, 0.5),
    ]
    assert_same_rows(report("upgrade_funnel", events), expected)


def test_users_expire_from_rolling_windows_after_7_and_28_days(report):
    visits = [(0, "1"), (0, "2"), (6, "2"), (7, "3"), (28, "3")]
    events = [
        make_event_at(day * DAY_SECONDS, userid=user_id) for day, user_id in visits
    ]
    expected = [
        (DAY, 2, 2, 2, 2, 1.0),
        (DAY + timedelta(6), 1, 2, 2, 0, 0.5),
        (DAY + timedelta(7), 1, 2, 3, 1, 1 / 3),
        (DAY + timedelta(28), 1, 1, 2, 0, 0.5),
    ]
    assert_same_rows(report("rolling_active_users", events), expected)


def test_arrival_delay_excludes_duplicate_events(report):
    def make_batch_event(batch_no: int, user_id: str, delay_ms: int) -> dict:
        received_at = datetime(2024, 11, 4, 12) + timedelta(milliseconds=delay_ms)
        return make_event(batch_no=batch_no, userid=user_id, received_at=received_at)

    initial_events = [
        make_batch_event(1, "7", 5),
        make_batch_event(1, "1", -20),
        make_batch_event(1, "1", 9),
        make_batch_event(1, "2", HOUR_MS),
    ]
    batch_events = [
        *initial_events,
        make_batch_event(1, "3", HOUR_MS + 1),
        make_batch_event(2, "1", 0),
    ]
    expected = [
        (1, 5, 3, 2, 1, HOUR_MS, HOUR_MS + 1, HOUR_MS + 1),
        (2, 1, 0, 1, 0, *[None] * 3),
    ]
    assert_same_rows(
        report("arrival_delay_report", [make_event()], log_batches=batch_events),
        expected,
    )


def test_plan_period_history_and_usage(report):
    events = [
        make_event_at(0),
        make_event_at(7200),
        make_event_at(7210),
        make_event_at(7210, level="paid", page="Home"),
    ]
    events += [
        make_event_at(DAY_SECONDS, level="paid"),
        make_event_at(3 * DAY_SECONDS, page="Home"),
    ]
    upgrade_ts = NOON_MS + 7_210_000
    downgrade_ts = NOON_MS + 3000 * DAY_SECONDS
    periods = [
        (7, 1, "free", NOON_MS, upgrade_ts, False, 2, 1),
        (7, 2, "paid", upgrade_ts, downgrade_ts, False, 2, 2),
        (7, 3, "free", downgrade_ts, None, True, 0, 0),
    ]
    assert_same_rows(
        report("user_level_history", events), [period[:6] for period in periods]
    )
    assert_same_rows(report("plan_period_usage", events), periods)


def test_audits_detect_duplicate_keys_and_orphan_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    build_star(
        warehouse,
        create_df(spark, LOGDATA_SCHEMA, [make_event()]),
        create_df(spark, SONGS_SCHEMA, [make_song()]),
    )
    # Inject a synthetic invalid row: a duplicate ID with an unknown user and song.
    invalid_row = warehouse.read("songplays").first().asDict() | {
        "sp_user_id": "8",
        "sp_song_id": "S9",
    }
    warehouse.table("songplays").append(
        create_df(spark, SONGPLAYS_SCHEMA, [invalid_row])
    )

    key_audit_df = JOBS["key_uniqueness_audit"](spark, warehouse.location)
    assert_same_rows(
        key_audit_df.filter("n_repeated_keys > 0"), [("songplays", 2, 0, 1, 1, 2)]
    )
    join_audit_df = JOBS["star_join_audit"](spark, warehouse.location).select(
        "dimension", "n_orphans"
    )
    assert_same_rows(
        join_audit_df, [("users", 1), ("song", 1), ("artist", 0), ("time", 0)]
    )
