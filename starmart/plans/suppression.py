"""Suppress erased users during loads, since their data remains in the source files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.events import user_id
from starmart.operators.joins import is_small_batch
from starmart.sources.validation import MALFORMED, SKIPPED
from starmart.storage.warehouse import Warehouse


def extract_user_id() -> Column:
    """Extract the user id from the first ``userid`` key (case-insensitive) in the JSON ``body``."""
    entries = F.map_entries(F.from_json("body", "map<string, string>"))
    user_id_entries = F.filter(
        entries, lambda entry: entry["key"].rlike(r"(?i)\Auserid\z")
    )
    return user_id(F.get(user_id_entries, 0)["value"])


def suppress_users(warehouse: Warehouse, requests: DataFrame) -> None:
    """Add each ``userid`` in ``requests`` to the suppression list applied to all future loads."""
    warehouse.claim()
    erased_users = warehouse.erased_users()
    requested_ids = requests.select(user_id().alias("user_id")).dropna().distinct()
    new_ids = requested_ids.join(erased_users.read(), "user_id", "left_anti")
    if not new_ids.isEmpty():
        erased_users.append(new_ids)


def exclude_erased_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Filter out the typed log rows of erased users. Rows without a user are kept."""
    if not warehouse.erased_users().exists():
        return events
    return events.join(
        _read_erased_users(warehouse), user_id() == F.col("_erased"), "left_anti"
    )


def redact_erased_user_lines(
    warehouse: Warehouse, validated_df: DataFrame
) -> DataFrame:
    """Null out erased users' validated log lines and mark them skipped, so no table loads them.

    Redacted lines stay in place to preserve line numbering. Malformed lines are treated as having
    no user.
    """
    if not warehouse.erased_users().exists():
        return validated_df
    line_user_id = F.when(
        F.col("outcome") != MALFORMED, F.coalesce(extract_user_id(), user_id())
    )
    is_retained = F.col("_erased").isNull()
    columns_to_redact = [
        "body",
        "column_name",
        *warehouse.staging("logdata").schema.names,
    ]
    return (
        validated_df.join(
            _read_erased_users(warehouse), line_user_id == F.col("_erased"), "left"
        )
        .withColumns(
            {name: F.when(is_retained, F.col(name)) for name in columns_to_redact}
        )
        .withColumn("outcome", F.when(is_retained, F.col("outcome")).otherwise(SKIPPED))
        .drop("_erased")
    )


def _read_erased_users(warehouse: Warehouse) -> DataFrame:
    users = warehouse.erased_users().read().toDF("_erased")
    return F.broadcast(users) if is_small_batch(users.count()) else users
