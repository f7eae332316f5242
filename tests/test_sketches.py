"""Test that sketch estimates stay within their documented error bounds."""

import pytest

from starmart.analytics import sketches
from tests.support import NOON_MS, collect_rows, run_duckdb_query


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_weekly_listener_sketches_stay_compact_at_high_cardinality(spark):
    week_ms = 7 * 24 * 3_600_000
    events_df = spark.range(800_000).selectExpr(
        "'NextSong' AS page",
        "string(id div 2 + id % 2 * 100000) AS userid",
        f"{NOON_MS} + id % 2 * {week_ms} AS ts",
    )
    weekly_df = sketches.build_weekly_listener_sketches(events_df)
    assert all(len(sketch) < 300_000 for _, sketch in collect_rows(weekly_df))
    ((_, _, *estimates),) = collect_rows(sketches.estimate_listener_overlap(weekly_df))
    assert estimates == pytest.approx([500_000, 300_000], abs=15_000)


def test_heavy_hitter_estimates_are_within_error_bounds(spark, data_dir):
    query = (
        "SELECT artist, song, count(*) FROM logdata"
        " WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL"
    )
    exact_counts = {row[:2]: row[2] for row in run_duckdb_query(data_dir, query)}
    estimated_counts = {
        row[:2]: row[2]
        for row in collect_rows(sketches.approx_heavy_songs(spark, data_dir))
    }
    threshold = sum(exact_counts.values()) / 1000
    assert {song_key for song_key, n in exact_counts.items() if n > threshold} <= set(
        estimated_counts
    )
    for song_key, estimate in estimated_counts.items():
        assert (
            exact_counts[song_key]
            >= threshold / 2
            >= abs(estimate - exact_counts[song_key])
        )
