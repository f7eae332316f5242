"""Activity log filters and deduplication shared by most jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.events import is_play, user_id
from starmart.functions.fingerprints import fingerprint
from starmart.schemas import EVENT_COLUMNS

# Session ids are not unique across users, so a session needs a composite key.
SESSION_KEYS = ["user_id", "sessionid"]


def deduplicate_events(
    events: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Deduplicate events on all event columns and return only ``columns``."""
    other_columns = [name for name in EVENT_COLUMNS if name not in columns]
    return (
        events.select(*columns, *fingerprint(other_columns)).distinct().select(*columns)
    )


def get_user_events(events: DataFrame) -> DataFrame:
    """Return the events that have a user, adding a ``user_id`` column."""
    return events.withColumn("user_id", user_id()).filter(F.col("user_id").isNotNull())


def get_user_plays(events: DataFrame) -> DataFrame:
    """Return the plays that have a user, adding a ``user_id`` column."""
    return get_user_events(events.filter(is_play()))


def get_plays_without_user(events: DataFrame) -> DataFrame:
    """Return the plays that have no user id and so cannot be loaded into the fact table."""
    return events.filter(is_play() & user_id().isNull())
