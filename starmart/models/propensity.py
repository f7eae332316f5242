"""Predict each user's propensity to churn or upgrade in the next two weeks.

Features are computed as of a cutoff date, and labels come from the two weeks starting on that date.
The model is trained on earlier cutoffs, whose label windows end before the holdout period, and
then scores users as of the first holdout day.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_or_zero
from starmart.functions.events import FREE, PAID, UPGRADE_PAGE, is_play
from starmart.functions.times import event_date
from starmart.models.holdout import holdout_start_date
from starmart.operators.activity import get_user_events
from starmart.sources.inputs import read_input
from starmart.storage.scratch import materialize

HORIZON_DAYS = 14
# Training cutoffs, in days before the start of the holdout period.
TRAINING_LEAD_DAYS = [14, 21, 28]


def build_user_snapshots(logdata: DataFrame) -> DataFrame:
    """Build ``features`` and labels at each cutoff for every user with prior activity.

    ``lead`` is the number of days from the cutoff to the holdout start; 0 marks the rows to score.
    """
    level = F.col("level")
    ends_on_free_tier = ~F.max(F.when(level != FREE, F.col("ts"))).eqNullSafe(
        F.max("ts")
    )
    daily_activity = materialize(
        get_user_events(logdata)
        .groupBy("user_id", event_date().alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_play()).alias("plays"),
            F.count_if(level == PAID).alias("paid_events"),
            F.count_if(F.col("page") == UPGRADE_PAGE).alias("upgrade_views"),
            ends_on_free_tier.alias("ends_free"),
        )
    )
    cutoff = F.date_sub(
        holdout_start_date(daily_activity, F.col("day"), HORIZON_DAYS), "lead"
    )
    age = F.col("age")
    before_cutoff = age > 0
    in_label_window = age.between(1 - HORIZON_DAYS, 0)
    return materialize(
        daily_activity.withColumn("lead", F.explode(F.lit([0, *TRAINING_LEAD_DAYS])))
        .withColumn("age", F.datediff(cutoff, "day"))
        .groupBy("user_id", "lead")
        .agg(
            F.array(*_build_feature_aggregates(age)).alias("features"),
            F.min_by("ends_free", F.when(before_cutoff, age)).alias("is_free"),
            (~F.bool_or(in_label_window)).alias("churned"),
            F.bool_or(in_label_window & (F.col("paid_events") > 0)).alias("upgraded"),
        )
        .filter(F.col("is_free").isNotNull())
    )


def _build_feature_aggregates(age: Column) -> list[Column]:
    """Return feature aggregates over a user's daily activity before the cutoff (``age > 0``)."""

    def lookback_sum(days: int | None, value: Column | str) -> Column:
        in_window = age > 0 if days is None else age.between(1, days)
        return sum_or_zero(
            F.when(in_window, F.col(value) if isinstance(value, str) else value)
        )

    recency_days = F.min(F.when(age > 0, age))
    tenure_days = F.max(age)
    visit_rate = F.try_divide(
        lookback_sum(None, F.lit(1)), tenure_days - recency_days + 7
    )
    free_events = lookback_sum(None, "events") - lookback_sum(None, "paid_events")
    count_features = [
        recency_days,
        recency_days * visit_rate,
        *(lookback_sum(days, F.lit(1)) for days in (7, 14, 28)),
        lookback_sum(28, "plays"),
        lookback_sum(HORIZON_DAYS, "upgrade_views"),
        lookback_sum(None, "upgrade_views"),
    ]
    return [
        *map(F.log1p, count_features),
        visit_rate,
        lookback_sum(None, "upgrade_views") / (free_events + 20),
        F.try_divide(lookback_sum(None, "paid_events"), lookback_sum(None, "events")),
    ]


def score_outcome(snapshots: DataFrame, label_col: str) -> DataFrame:
    """Return each user's actual label and predicted ``probability`` for the holdout period.

    Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    examples = snapshots.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col(label_col).cast("double"),
        }
    )
    training = examples.filter(F.col("lead") > 0)
    holdout = examples.filter(F.col("lead") == 0)
    n_examples, n_positive = training.agg(F.count("*"), F.count_if(label_col)).first()
    if 0 < n_positive < n_examples:
        holdout = (
            LogisticRegression(regParam=0.01, tol=1e-5).fit(training).transform(holdout)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((n_positive + 1) / (n_examples + 2))
    return holdout.select("user_id", label_col, probability.alias("probability"))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict user churn (14 days of inactivity), with actuals from the log's last two weeks."""
    return score_outcome(
        build_user_snapshots(read_input(spark, data_dir, "logdata")), "churned"
    )


def upgrade_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict free-user upgrades within 14 days, with actuals from the log's last two weeks."""
    snapshots = build_user_snapshots(read_input(spark, data_dir, "logdata"))
    return score_outcome(snapshots.filter("is_free"), "upgraded")
