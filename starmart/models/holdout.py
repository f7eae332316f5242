"""Time-based holdout that reserves the most recent days for model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def holdout_start_date(df: DataFrame, date_col: Column, n_days: int) -> Column:
    """Return the start date of the last ``n_days`` days of ``df``, or null if it is empty."""
    (max_date,) = df.agg(F.max(date_col)).first()
    return F.date_sub(F.lit(max_date).cast("date"), n_days - 1)
