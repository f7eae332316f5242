"""Compare audits and repairs that have no SQL definition with brute-force results."""

import json
from collections import Counter, defaultdict

import pytest

from starmart.quality.audits import staging_column_profile
from starmart.quality.matching import fuzzy_catalogue_match
from starmart.quality.raw_keys import raw_key_report
from starmart.schemas import STAGING_TABLES, is_text
from tests.brute_force import edit_distance
from tests.support import (
    assert_same_rows,
    make_event,
    make_song,
    read_table_as_dicts,
    write_tables,
)


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_column_profile(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for table, schema in STAGING_TABLES.items():
        rows = read_table_as_dicts(data_dir, table)
        for field in schema:
            values = [row[field.name] for row in rows if row[field.name] is not None]
            counts = (len(rows), len(rows) - len(values), len(set(values)))
            if is_text(field):
                n_blanks = sum(not value.strip(" ") for value in values)
                type_stats = (
                    n_blanks,
                    max(len(value.encode()) for value in values),
                    None,
                    None,
                )
            else:
                type_stats = (None, None, float(min(values)), float(max(values)))
            expected.append((table, field.name, *counts, *type_stats))
    assert_same_rows(staging_column_profile(spark, data_dir), expected)


def brute_force_closest_songs(data_dir: str) -> list[tuple]:
    def normalize(text: str) -> str:
        return text.strip(" ").lower()

    songs = read_table_as_dicts(data_dir, "songs")
    catalogue_keys = {
        (row["title"], row["artist_name"], row["duration"]) for row in songs
    }
    songs_by_artist = defaultdict(list)
    for row in songs:
        if None not in (row["song_id"], row["artist_name"], row["duration"]):
            songs_by_artist[normalize(row["artist_name"])].append(row)
    plays = [
        row
        for row in read_table_as_dicts(data_dir, "logdata")
        if row["page"] == "NextSong"
    ]
    matches = []
    for play_key, n_plays in Counter(
        (p["song"], p["artist"], p["length"]) for p in plays
    ).items():
        if None in play_key or play_key in catalogue_keys:
            continue
        title, artist, length = play_key
        candidates = [
            (
                edit_distance(normalize(title), normalize(row["title"])),
                duration_diff,
                row["song_id"],
            )
            for row in songs_by_artist[normalize(artist)]
            if (duration_diff := abs(row["duration"] - length)) < 0.5
        ]
        if candidates and (best_match := min(candidates))[0] <= 2:
            matches.append((*play_key, best_match[2], best_match[0], n_plays))
    return matches


@pytest.fixture(scope="module")
def prolific_dir(tmp_path_factory):
    """Write hundreds of similar titles by one artist, with play lengths at the tolerance boundary."""
    songs = [make_song(title=f"Take {i * 37}", song_id=f"S{i}") for i in range(300)]
    titles = ["take 370 ", "Tkae 1110", "Tak 7", "Taken 🎵99", "", "Other"]
    lengths = [199.75, 199.76, 200.25, 200.74, 200.75]
    events = [
        make_event(song=title, length=length) for title in titles for length in lengths
    ]
    return write_tables(
        tmp_path_factory.mktemp("prolific"), logdata=events, songs=songs
    )


@pytest.mark.parametrize("data", ["awkward_dir", "prolific_dir", "sample_dir"])
def test_fuzzy_catalogue_match_finds_closest_songs(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = brute_force_closest_songs(data_dir)
    assert expected
    assert_same_rows(fuzzy_catalogue_match(spark, data_dir), expected)


def test_raw_key_report_flags_keys_ignored_by_load(spark, tmp_path):
    # The malformed line is synthetic test data.
    bodies = [
        '{"ts":1,"userid":"7"}',
        '{"ts":2,"ts":3,"device":{"os":1}}',
        '{"ts":',
        "[1]",
    ]
    lines = [
        {"file_path": "a.json", "line_no": i, "body": body}
        for i, body in enumerate(bodies)
    ]
    files = [
        {"file_path": f"{i}.json", "body": json.dumps({"title": None})} for i in (1, 2)
    ]
    assert_same_rows(
        raw_key_report(
            spark, write_tables(tmp_path, log_lines=lines, song_files=files)
        ),
        [
            ("logdata", "ts", "loaded", 2, 1),
            ("logdata", "userid", "wrong_case", 1, 1),
            ("logdata", "device", "unknown", 1, 1),
            ("songs", "title", "loaded", 2, 2),
        ],
    )
