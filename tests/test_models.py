"""Test that the models outperform simple baselines on holdout data, without data leakage."""

import math
from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest
from starmart.models.forecast import hourly_traffic_forecast
from starmart.models.propensity import churn_prediction, upgrade_propensity
from starmart.models.recommendations import artist_recommendations
from starmart.models.release_years import release_year_estimate
from starmart.models.segments import listener_segments
from tests.brute_force import pairwise_auc
from tests.support import (
    NOON_MS,
    assert_same_rows,
    make_event,
    to_epoch_millis,
    collect_rows,
    make_song,
    read_table_as_dicts,
    write_tables,
)

# The sample log ends on 2025-01-12.
LAST_FORTNIGHT = to_epoch_millis("2024-12-30 00:00")
LAST_WEEK = to_epoch_millis("2025-01-06 00:00")
USER_OUTCOMES_SQL = """
    SELECT user_id,
           NOT bool_or(held_out),
           bool_or(held_out AND level = 'paid'),
           bool_and(level = 'free') FILTER (ts = last_seen)
    FROM (SELECT *, max(ts) FILTER (NOT held_out) OVER (PARTITION BY user_id) AS last_seen
          FROM (SELECT *, event_date > max(event_date) OVER () - 14 AS held_out FROM result))
    WHERE last_seen IS NOT NULL
    GROUP BY user_id
"""


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    """Provide edge-case data to check output shape, and a large dataset to also measure accuracy."""
    return request.getfixturevalue(request.param)


def compute_reference_auc(predictions: list[tuple]) -> float:
    positives, negatives = (
        [p for _, label, p in predictions if label == target]
        for target in (True, False)
    )
    return pairwise_auc(positives, negatives)


@pytest.mark.parametrize(
    ("job", "actual", "start"),
    [
        (churn_prediction, "churned", LAST_FORTNIGHT),
        (upgrade_propensity, "upgraded", LAST_FORTNIGHT),
        (artist_recommendations, "", LAST_FORTNIGHT),
        (hourly_traffic_forecast, "n_plays", LAST_WEEK),
    ],
)
def test_predictions_do_not_depend_on_holdout_data(
    spark, sample_dir, tmp_path, job, actual, start
):
    events = read_table_as_dicts(sample_dir, "logdata")
    filtered_events = [
        row for row in events if row["ts"] < start or row["userid"] == "42"
    ]
    filtered_dir = write_tables(
        tmp_path,
        logdata=filtered_events,
        songs=read_table_as_dicts(sample_dir, "songs"),
    )
    assert len(filtered_events) < len(events)
    assert_same_rows(
        job(spark, filtered_dir).drop(actual), job(spark, sample_dir).drop(actual)
    )


def test_release_year_estimates_are_in_range_and_beat_median_baseline(
    spark, data_dir, large_dir
):
    years_by_song = defaultdict(list)
    for row in read_table_as_dicts(data_dir, "songs"):
        years_by_song[row["song_id"]] += [row["year"]] if (row["year"] or 0) > 0 else []
    labels = [
        (song_id, min(years, default=None))
        for song_id, years in years_by_song.items()
        if song_id
    ]
    predictions = collect_rows(release_year_estimate(spark, data_dir))
    assert_same_rows([row[:2] for row in predictions], labels)
    known_years = [year for _, year in labels if year]
    estimates = [estimate for *_, estimate in predictions]
    assert min(known_years) <= min(estimates) and max(estimates) <= max(known_years)
    if data_dir == large_dir:
        median_year = median(known_years)
        total_abs_error = sum(
            abs(year - estimate) for _, year, estimate in predictions if year
        )
        assert (
            total_abs_error <= sum(abs(year - median_year) for year in known_years) / 2
        )


def test_release_year_estimate_has_no_target_leakage(spark, tmp_path):
    other_songs = [
        make_song(song_id=f"X{n}", artist_id=f"A{n % 3}", year=1980 + n)
        for n in range(12)
    ]
    estimates = []
    for label_year in (1900, 2020, 0):
        data_dir = write_tables(
            tmp_path / str(label_year), songs=[make_song(year=label_year), *other_songs]
        )
        prediction_df = release_year_estimate(spark, data_dir).filter("song_id = 'S1'")
        estimates.append(prediction_df.first().estimated_year)
    assert len(set(estimates)) == 1


def test_segmentation_handles_fewer_distinct_profiles_than_clusters(spark, tmp_path):
    events = [
        make_event(userid=str(user), ts=NOON_MS + user % 2 * 3_600_000)
        for user in range(6)
    ]
    assignments = collect_rows(
        listener_segments(spark, write_tables(tmp_path, logdata=events))
    )
    assert len({segment for _, _, segment, _ in assignments}) == 2
    assert all(distance == 0 for *_, distance in assignments)
