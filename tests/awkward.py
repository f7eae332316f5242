"""Synthetic input tables, sampled from small value sets so that ties and edge cases are common."""

import json
import random
from datetime import datetime, timedelta

from starmart.functions.times import HOUR_MS
from tests.support import as_log_object, make_event, to_epoch_millis, make_song

VALID_USER_IDS = [
    "1",
    "1",
    "1",
    "2",
    " 2 ",
    "003",
    "+4",
    "-5",
    "10",
    "11",
    "12",
    "13",
    "2147483647",
]
INVALID_USER_IDS = ["", " ", "guest", "7.0", "8\t", "9\n", "2147483648", "٣", "1 2"]
PAGES = ["NextSong"] * 9 + ["Home", "Upgrade", "Submit Upgrade", "nextsong"]
LEVELS = ["free"] * 5 + ["paid"] * 3 + ["Paid", "trial"]
# The last two sort differently by code point and by UTF-16 code unit.
TITLES = ["Tune", "Tune ", "tune", "Tunes", "Té", "Té", "￮", "🎵"]
ARTIST_NAMES = ["Band", "Band ", " band", "Solo", "", None]
DURATIONS = [200.25, 200.0, 0.0, 1.0, 7200.5, None]
BASE_TIMESTAMPS_MS = [
    0,
    to_epoch_millis("2024-03-10 02:30"),
    to_epoch_millis("2024-12-29 00:00"),
    to_epoch_millis("2024-12-30 00:00"),
    to_epoch_millis("2025-01-01 00:00"),
    to_epoch_millis("2025-01-05 23:00"),
    to_epoch_millis("2025-01-26 12:00"),
    to_epoch_millis("2100-01-01 00:00"),
]
OFFSETS_MS = [
    0,
    1,
    400,
    999,
    1500,
    100_125,
    200_000,
    900_000,
    1_800_000,
    1_800_001,
    HOUR_MS,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except the path map."""
    rng = random.Random(seed)
    pick = rng.choice

    def generate_song() -> dict:
        return make_song(
            artist_id=pick(["A1", "A2", "A3", "a1", "A🎵", "A￮", None]),
            artist_latitude=pick([None, -0.5, 0.0, 90.0, 91.0]),
            artist_longitude=pick([None, -180.0, 7.5]),
            artist_location=pick([None, "", " ", "Town"]),
            artist_name=pick(ARTIST_NAMES),
            song_id=pick([f"S{i}" for i in range(24)] + [None] * 3),
            title=pick(TITLES),
            duration=pick(DURATIONS),
            year=pick([0, None, -3, 1999, 2000, 2009]),
        )

    songs = [generate_song() for _ in range(70)]
    songs += rng.choices(songs, k=5) + [
        make_song(song_id=None, artist_id=None, title="Nameless")
    ]
    batch_songs = [
        generate_song() | {"song_id": pick([f"S{n}", f"N{n}", None])}
        for n in [1, 2] * 15
    ]
    batch_songs += (
        rng.choices(songs, k=8) + [make_song(artist_id="New", title="Nameless")] * 3
    )
    rng.shuffle(batch_songs)

    def generate_event(base_timestamps: list[int]) -> dict:
        song = pick(songs + batch_songs) if rng.random() < 0.85 else generate_song()
        return make_event(
            artist=song["artist_name"],
            song=song["title"] if rng.random() < 0.95 else None,
            length=song["duration"],
            firstname=pick(["Ada", "Bo", None]),
            gender=pick(["F", "M", None]),
            iteminsession=pick([0, 1, None]),
            level=pick(LEVELS),
            location=pick(["Town", "Town ", None]),
            page=pick(PAGES),
            sessionid=rng.randrange(pick([3, 12, 200])),
            status=pick([200, 200, 399, 400]),
            ts=pick(base_timestamps) + pick([1, -1]) * pick(OFFSETS_MS),
            useragent=pick(["Player", None]),
            userid=(
                pick(VALID_USER_IDS) if rng.random() < 0.85 else pick(INVALID_USER_IDS)
            ),
        )

    events = [generate_event(BASE_TIMESTAMPS_MS) for _ in range(1200)]
    events += [
        generate_event(BASE_TIMESTAMPS_MS) | {"userid": str(100 + i % 30)}
        for i in range(120)
    ]
    events += rng.choices(events, k=60)
    events += [
        generate_event([0]) | _get_play_event_key(row)
        for row in rng.choices(events, k=100)
    ]
    rng.shuffle(events)

    batch_events: list[dict] = []
    for batch_no, base_timestamps in [
        (1, BASE_TIMESTAMPS_MS[:3]),
        (2, BASE_TIMESTAMPS_MS[2:4]),
        (5, BASE_TIMESTAMPS_MS[:5]),
    ]:
        new_events = [generate_event(base_timestamps) for _ in range(80)]
        prior_events = [
            row for row in events + batch_events if row["ts"] <= max(base_timestamps)
        ]
        for row in (
            new_events + rng.choices(new_events, k=10) + rng.choices(prior_events, k=20)
        ):
            delay = timedelta(
                milliseconds=pick([-5, 0, 70, HOUR_MS, HOUR_MS + 1]) + 0.7
            )
            received_at = (
                datetime(1970, 1, 1) + timedelta(milliseconds=row["ts"]) + delay
            )
            batch_events.append(
                row | {"batch_no": batch_no, "received_at": received_at}
            )

    def to_raw_json(record: dict) -> str:
        # Inject synthetic corruption into some of the records.
        body = json.dumps(record, ensure_ascii=pick([True, False]))
        corrupted = dict(
            record, **{pick(list(record)): pick([None, "é" * 200, 1.5, [1]])}
        )
        return pick(
            [body] * 20 + ["", body[:40], json.dumps(corrupted), json.dumps(corrupted)]
        )

    line_events = [generate_event(BASE_TIMESTAMPS_MS) for _ in range(150)] + events[:20]
    return {
        "logdata": events,
        "songs": songs,
        "log_batches": batch_events,
        "song_batches": [
            row | {"record_id": i, "batch_no": pick([1, 2, 5])}
            for i, row in enumerate(batch_songs)
        ],
        "log_lines": [
            {
                "file_path": f"log/{'deeper/' * (i % 2)}{i % 20}.json",
                "line_no": i // 20 + 1,
                "body": to_raw_json(as_log_object(row)),
            }
            for i, row in enumerate(line_events)
        ],
        "song_files": [
            {"file_path": f"songs/{i % 3}/{i}.json", "body": to_raw_json(row)}
            for i, row in enumerate(songs[:40] + batch_songs)
        ],
    }


def _get_play_event_key(row: dict) -> dict:
    """Return the fields that must match for two plays to be deduplicated into one fact row."""
    key_columns = ["ts", "userid", "sessionid", "level", "location", "useragent"]
    return {name: row[name] for name in key_columns}
