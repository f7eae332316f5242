"""Forecast hourly plays as a recent daily level multiplied by weekly seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_or_zero
from starmart.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    from_epoch_seconds,
    play_date,
)
from starmart.models.holdout import holdout_start_date
from starmart.plans.star import read_songplays
from starmart.storage.scratch import materialize

# Weekly exponential decay factors. The level drifts, while seasonality is nearly stable.
LEVEL_DECAY = 0.6
SEASONALITY_DECAY = 0.9
# Prior strength: above this many plays, a weekday's hourly profile outweighs the overall profile.
SEASONALITY_PRIOR_PLAYS = 5000


def forecast_last_week(songplays: DataFrame) -> DataFrame:
    """Return actual and forecast plays for each hour of the last seven days, fit on prior data."""
    hourly_plays = materialize(
        songplays.groupBy(
            play_date().alias("day"), F.hour("sp_start_time").alias("hour")
        ).count()
    )
    holdout_start = holdout_start_date(hourly_plays, F.col("day"), 7)
    day_offset = F.datediff("day", holdout_start)

    def decay_weight(decay: float) -> Column:
        return F.when(
            day_offset < 0, F.pow(F.lit(decay), F.floor((-1 - day_offset) / 7))
        )

    daily_plays = hourly_plays.groupBy("day").agg(F.sum("count").alias("count"))
    level = daily_plays.agg(
        F.try_divide(
            F.sum(decay_weight(LEVEL_DECAY) * F.col("count")),
            F.sum(decay_weight(LEVEL_DECAY)),
        )
    ).scalar()
    hour_of_week_plays = hourly_plays.groupBy(
        F.pmod(day_offset, 7).alias("day_no"), "hour"
    ).agg(
        sum_or_zero(F.when(day_offset >= 0, F.col("count"))).alias("n_plays"),
        sum_or_zero(decay_weight(SEASONALITY_DECAY) * F.col("count")).alias("past"),
    )
    hour_grid = songplays.sparkSession.range(7).select(
        F.col("id").alias("day_no"), F.explode(F.lit(list(range(24)))).alias("hour")
    )

    def sum_past_plays(*partition_cols: str) -> Column:
        return F.sum("past").over(Window.partitionBy(*partition_cols))

    day_factor = F.try_divide(sum_past_plays("day_no") * 7, sum_past_plays())
    prior_hour_share = F.try_divide(sum_past_plays("hour"), sum_past_plays())
    hour_share = (F.col("past") + SEASONALITY_PRIOR_PLAYS * prior_hour_share) / (
        sum_past_plays("day_no") + SEASONALITY_PRIOR_PLAYS
    )
    day_start = (F.unix_date(holdout_start) + F.col("day_no")) * DAY_SECONDS
    epoch_seconds = day_start + F.col("hour") * HOUR_SECONDS
    return (
        hour_grid.filter(holdout_start.isNotNull())
        .join(hour_of_week_plays, ["day_no", "hour"], "left")
        .fillna(0)
        .select(
            from_epoch_seconds(epoch_seconds).alias("hour_start"),
            "n_plays",
            F.coalesce(level * day_factor * hour_share, F.lit(0.0)).alias("forecast"),
        )
    )


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly plays one week ahead, with actuals from the log's last week."""
    return forecast_last_week(read_songplays(spark, data_dir))
