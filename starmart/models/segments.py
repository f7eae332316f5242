"""Cluster listeners by the hours of the day at which they listen."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.star import read_songplays
from starmart.storage.scratch import materialize

HOURS = range(24)
# Convergence threshold: the share of listeners that may be closer to another segment's centroid.
REASSIGNMENT_TOLERANCE = 0.005
_MAX_ITERATIONS = 100

Centroids = list[list[float]]


def build_hourly_profiles(songplays: DataFrame) -> DataFrame:
    """Return each user's play count and ``profile``, their share of plays per hour of the day."""
    play_count = F.count("*")
    profile = F.array(
        *(F.count_if(F.col("hour") == hour) / play_count for hour in HOURS)
    )
    return (
        songplays.withColumn("hour", F.hour("sp_start_time"))
        .groupBy(F.col("sp_user_id").cast("int").alias("user_id"))
        .agg(play_count.alias("n_plays"), profile.alias("profile"))
    )


def segment_listeners(songplays: DataFrame, n_segments: int = 4) -> DataFrame:
    """Return each user's k-means ``segment`` and squared ``distance`` from its centroid.

    The initial centroids split the day into equal intervals. Lloyd's algorithm updates them until
    convergence, and an empty segment is reseeded with the profile farthest from its centroid.
    """
    profiles = materialize(build_hourly_profiles(songplays))
    share = n_segments / len(HOURS)
    centroids = [
        [share * (int(hour * share) == n) for hour in HOURS] for n in range(n_segments)
    ]
    if profiles.isEmpty():
        return _with_segments(profiles, F.lit(0), F.lit(0.0))

    for _ in range(_MAX_ITERATIONS):
        means = _compute_segment_means(profiles, centroids)
        all_non_empty = len(means) == len(centroids)
        if (
            all_non_empty
            and _compute_reassignment_rate(profiles, centroids, means)
            <= REASSIGNMENT_TOLERANCE
        ):
            segment = _nearest(centroids)
            distance = _centroid_distances(means)[segment]
            farthest_profile = (
                _find_farthest_profile(profiles, distance)
                if len(means) < n_segments
                else None
            )
            if farthest_profile is None:
                return _with_segments(profiles, segment, distance)
            means.append(farthest_profile)
        centroids = means
    raise RuntimeError(f"the segments did not settle in {_MAX_ITERATIONS} iterations")


def _with_segments(profiles: DataFrame, segment: Column, distance: Column) -> DataFrame:
    return profiles.withColumns({"segment": segment, "distance": distance}).drop(
        "profile"
    )


def _centroid_distances(centroids: Centroids) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(F.lit(centroids), squared_distance)


def _nearest(centroids: Centroids) -> Column:
    distances = _centroid_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_segment_means(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Assign profiles to their nearest centroid and return the mean of each non-empty segment."""
    mean = F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS))
    return [
        means
        for _, means in sorted(
            profiles.groupBy(_nearest(centroids)).agg(mean).collect()
        )
    ]


def _compute_reassignment_rate(
    profiles: DataFrame, centroids: Centroids, means: Centroids
) -> float:
    is_reassigned = _nearest(centroids) != _nearest(means)
    return profiles.agg(F.avg(is_reassigned.cast("int"))).first()[0]


def _find_farthest_profile(profiles: DataFrame, distance: Column) -> list[float] | None:
    """Return the profile farthest from its centroid, or None if all match theirs up to rounding."""
    return (
        profiles.filter(distance > 1e-24).agg(F.max_by("profile", distance)).first()[0]
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by their hourly listening profile."""
    return segment_listeners(read_songplays(spark, data_dir))
