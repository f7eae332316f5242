"""Recommend artists played by users with similar taste.

Play counts are factorised with ALS, and users are clustered by their normalised factor vectors.
Each cluster ranks all artists, so any artist can be recommended. The cost scales with the number
of plays and with clusters times artists, rather than with users times artists.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.times import play_date
from starmart.models.holdout import holdout_start_date
from starmart.operators.joins import lookup_join, null_safe_anti_join
from starmart.operators.ranking import top_n_per_group, with_row_number
from starmart.plans.star import read_songplays
from starmart.storage.scratch import materialize

HELD_OUT_DAYS = 14
# Smoothing prior: the number of pseudo-listeners per cluster that follow global artist popularity.
PRIOR_LISTENERS = 50


def cluster_users_by_taste(
    ratings: DataFrame, n_clusters: int, n_factors: int = 12, seed: int = 1
) -> DataFrame:
    """Assign each user a cluster id, ``taste``, from their ``liking`` of each ``artist_no``."""
    if ratings.isEmpty():
        return ratings.select("user_id", F.lit(0).alias("taste"))
    n_blocks = ratings.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        userCol="user_id",
        itemCol="artist_no",
        ratingCol="liking",
        implicitPrefs=True,
        rank=n_factors,
        maxIter=6,
        seed=seed,
    ).setNumBlocks(n_blocks)
    factors = materialize(als.fit(ratings).userFactors)
    # Fix the row order so that k-means initialisation is deterministic.
    sorted_factors = factors.repartition(n_blocks, "id").sortWithinPartitions("id")
    vectors = sorted_factors.select(
        "id", array_to_vector(F.col("features")).alias("factors")
    )
    unit_vectors = Normalizer(inputCol="factors", outputCol="features").transform(
        vectors
    )
    kmeans_model = KMeans(k=n_clusters, initMode="random", maxIter=10, seed=seed).fit(
        unit_vectors
    )
    assignments = kmeans_model.transform(unit_vectors).select("id", "prediction")
    return materialize(assignments.toDF("user_id", "taste"))


def score_artists_by_cluster(
    clustered_ratings: DataFrame, artists: DataFrame, n_clusters: int
) -> DataFrame:
    """Rank artists per cluster by ``score``, the smoothed share of its users who play them."""
    cluster_sizes = clustered_ratings.groupBy("taste").agg(
        F.count_distinct("user_id").alias("n_members")
    )
    listener_counts = clustered_ratings.groupBy("taste", "artist_id").agg(
        F.count("*").alias("n_fans")
    )
    popularity = F.col("listeners") / cluster_sizes.agg(F.sum("n_members")).scalar()
    smoothed_count = F.coalesce("n_fans", F.lit(0)) + PRIOR_LISTENERS * popularity
    cluster_artists = artists.withColumn(
        "taste", F.explode(F.sequence(F.lit(0), F.lit(n_clusters - 1)))
    )
    joined = lookup_join(cluster_artists, cluster_sizes, ["taste"]).join(
        listener_counts, ["taste", "artist_id"], "left"
    )
    score = (smoothed_count / (F.col("n_members") + PRIOR_LISTENERS)).alias("score")
    scores = materialize(joined.select("taste", "artist_id", score))
    return with_row_number(scores, [F.desc("score"), "artist_id"], within=["taste"])


def recommend_artists(
    songplays: DataFrame, top_n: int = 10, n_clusters: int = 24
) -> DataFrame:
    """Return each user's ``top_n`` highest-scoring artists among those only others have played."""
    pair_keys = ["user_id", "artist_id"]
    ratings = materialize(
        songplays.dropna(subset="sp_artist_id")
        .groupBy(F.col("sp_user_id").cast("int"), "sp_artist_id")
        .agg(F.log1p(F.count("*")))
        .toDF(*pair_keys, "liking")
    )
    listener_counts = ratings.groupBy("artist_id").agg(F.count("*").alias("listeners"))
    artists = with_row_number(listener_counts, ["artist_id"], "artist_no")
    users = cluster_users_by_taste(
        lookup_join(ratings, artists, ["artist_id"]), n_clusters
    ).join(ratings.groupBy("user_id").agg(F.count("*").alias("n_heard")), "user_id")
    clustered_ratings = materialize(lookup_join(ratings, users, ["user_id"]))
    candidates = _generate_candidates(
        clustered_ratings,
        score_artists_by_cluster(clustered_ratings, artists, n_clusters),
        top_n,
    )
    top_artists = top_n_per_group(
        null_safe_anti_join(candidates, ratings, pair_keys),
        ["user_id"],
        ["position"],
        top_n,
    )
    return top_artists.select("user_id", "rank", "artist_id", "score")


def _generate_candidates(
    clustered_ratings: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return a superset of each user's ``top_n`` unplayed artists from their cluster's ranking.

    These are within the first ``n_heard`` + ``top_n`` positions, each at most ``top_n`` positions
    after the start or after a played artist. A user's positions are never collected into one array.
    """
    position = F.col("position")
    played_positions = lookup_join(
        clustered_ratings, rankings, ["taste", "artist_id"]
    ).select(
        "user_id",
        "taste",
        F.when(position < F.col("n_heard") + top_n, position).alias("position"),
    )
    start_positions = played_positions.withColumn(
        "position", F.explode(F.array(F.lit(0), position))
    ).dropna()
    next_positions = F.explode(F.sequence(position + 1, position + top_n))
    candidate_positions = (
        start_positions.distinct().withColumn("position", next_positions).distinct()
    )
    return lookup_join(candidate_positions, rankings, ["taste", "position"])


def artist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed artists to each listener, training on all but the last 14 days."""
    plays = materialize(
        read_songplays(spark, data_dir)
        .dropna(subset="sp_artist_id")
        .select("sp_start_time", "sp_user_id", "sp_session_id", "sp_artist_id")
    )
    holdout_start = holdout_start_date(plays, play_date(), HELD_OUT_DAYS)
    return recommend_artists(plays.filter(play_date() < holdout_start))
