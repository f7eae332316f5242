"""Aggregate expressions whose results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def arg_max(value: Column, score: Column) -> Column:
    """Return the non-null value with the highest score, breaking ties by the smallest value."""
    sort_key = F.struct((-score).alias("order"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
