"""Test the star schema rules on inputs small enough to verify by hand."""

from datetime import datetime

import pytest

from starmart.plans import star
from starmart.plans.build import check_primary_key, fact_songplays
from starmart.plans.export import songplays_wide_export
from starmart.plans.questions import question_report
from starmart.plans.star import LONG_TEXT_COLUMNS, songplay_rows, time_rows, user_rows
from starmart.schemas import LOGDATA_SCHEMA, SONGPLAY_ID, SONGS_SCHEMA
from starmart.storage.fact_table import FactTable
from tests.support import (
    NOON_MS,
    assert_same_rows,
    make_event,
    create_df,
    to_epoch_millis,
    collect_rows,
    make_song,
    write_tables,
)


def test_user_dimension_keeps_only_valid_integer_ids(spark):
    valid_ids = {" 07 ": 7, "7": 7, "+8": 8, "-9": -9, "2147483647": 2**31 - 1}
    invalid_ids = ["", " ", "guest", "1.0", "2\t", "3\n", "2147483648", "٣", "4 5", "+"]
    events_df = create_df(
        spark,
        LOGDATA_SCHEMA,
        [make_event(userid=user_id) for user_id in [*valid_ids, *invalid_ids]],
    )
    assert_same_rows(
        user_rows(events_df).select("user_id"), zip(set(valid_ids.values()))
    )


def test_time_dimension_edge_cases(spark):
    timestamps = [
        -1500,
        -999,
        999,
        to_epoch_millis("2024-12-30 00:00"),
        to_epoch_millis("2024-03-10 02:30"),
        2**42,
    ]
    assert_same_rows(
        time_rows(
            create_df(
                spark,
                LOGDATA_SCHEMA,
                [make_event(ts=ts, page="Home", userid="") for ts in timestamps],
            )
        ),
        [
            (datetime(1969, 12, 31, 23, 59, 59), 23, 31, 1, 12, 1969, 3),
            (datetime(1970, 1, 1), 0, 1, 1, 1, 1970, 4),
            (datetime(2024, 12, 30), 0, 30, 1, 12, 2024, 1),
            (datetime(2024, 3, 10, 2, 30), 2, 10, 10, 3, 2024, 0),
            (datetime(2109, 5, 15, 7, 35, 11), 7, 15, 20, 5, 2109, 3),
        ],
    )


def test_songplay_rows_handles_duplicates_fan_out_and_unmatched_plays(spark):
    events = [
        make_event(sessionid=1),
        make_event(sessionid=1, ts=NOON_MS + 400, iteminsession=1),
        make_event(sessionid=2, song="Twice"),
        make_event(sessionid=3, length=200.26),
        make_event(sessionid=4, artist=None),
        make_event(sessionid=5, song="Tune "),
        make_event(sessionid=6, page="Home"),
        make_event(sessionid=7, userid=" "),
    ]
    songs = [make_song(), make_song(), make_song(artist_name=None)]
    songs += [make_song(title="Twice", song_id=song_id) for song_id in ("S2", "S3")]
    staging_dfs = create_df(spark, LOGDATA_SCHEMA, events), create_df(
        spark, SONGS_SCHEMA, songs
    )
    common_expected = [(1, "S1"), (2, "S2"), (2, "S3"), (3, None), (4, None)]
    for ignore_spaces, padded_song_id in [(False, None), (True, "S1")]:
        songplays_df = songplay_rows(*staging_dfs, ignore_trailing_spaces=ignore_spaces)
        assert_same_rows(
            songplays_df.select("sp_session_id", "sp_song_id"),
            [*common_expected, (5, padded_song_id)],
        )


def test_deduplication_key_includes_omitted_columns(spark):
    clients = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("", None),
        (None, None),
    ] * 2
    events_df = create_df(
        spark,
        LOGDATA_SCHEMA,
        [make_event(location=location, useragent=agent) for location, agent in clients],
    )
    assert (
        songplay_rows(
            events_df, create_df(spark, SONGS_SCHEMA, []), omit=LONG_TEXT_COLUMNS
        ).count()
        == 6
    )


def test_fact_load_assigns_unique_ids_and_quarantines_anonymous_plays(spark, tmp_path):
    plays = [make_event(ts=NOON_MS + i * 9_000_000) for i in range(50)]
    anonymous_play = make_event(userid="guest")
    events = [*plays, anonymous_play, make_event(userid="", page="Home")]
    fact_df = fact_songplays(
        spark, write_tables(tmp_path / "in", logdata=events), str(tmp_path)
    )
    ids = {row_id for (row_id,) in collect_rows(fact_df.select(SONGPLAY_ID))}
    assert len(ids) == 50 and min(ids) >= 1
    quarantine_table = FactTable(spark, str(tmp_path / "songplays")).set_aside
    assert_same_rows(quarantine_table.read(), [anonymous_play.values()])


def test_primary_key_check_rejects_duplicates(spark):
    ids = [1, 2, 32_768, 32_769, 2**33 + 1, 2**40]
    check_primary_key(create_df(spark, f"{SONGPLAY_ID} bigint", zip(ids)))
    with pytest.raises(ValueError, match="2 rows repeat"):
        check_primary_key(
            create_df(spark, f"{SONGPLAY_ID} bigint", zip([*ids, 32_768, 2**40]))
        )


def test_question_report_counts_each_play_once_per_dimension_row(spark, tmp_path):
    overrides = {
        "artist_id": "A2",
        "artist_name": "Duo",
        "song_id": "S2",
        "title": "Air",
        "year": 0,
    }
    songs = [make_song(artist_location=location) for location in "XYZ"] + [
        make_song(**overrides)
    ]
    events = [make_event()] + [
        make_event(artist="Duo", song="Air", ts=NOON_MS - offset_ms)
        for offset_ms in (1000, 2000)
    ]
    report_df = question_report(
        spark, write_tables(tmp_path, logdata=events, songs=songs)
    )
    assert_same_rows(
        report_df.drop("question"),
        [(1, 1, "Air"), (2, 1, "Band"), (3, 1, "11"), (3, 2, "12"), (4, 1, "2001")],
    )


def test_export_overwrites_previous_output(spark, tmp_path):
    for run_no, timestamp in enumerate(["2024-11-30 23:59", "2025-01-01 00:00"]):
        data_dir = write_tables(
            tmp_path / str(run_no), logdata=[make_event(ts=to_epoch_millis(timestamp))]
        )
        assert songplays_wide_export(spark, data_dir, str(tmp_path)).count() == 1
    export_dir = tmp_path / "songplays_wide"
    assert list(export_dir.glob("year=*/month=*")) == [export_dir / "year=2025/month=1"]
