"""A feed of user upgrades and downgrades. Late events can insert, update or retract changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.analytics.subscriptions import get_levels_by_timestamp
from starmart.functions.times import partition_date
from starmart.operators.activity import get_user_events
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join, rows_matching
from starmart.operators.sequences import with_next
from starmart.sources.inputs import stream_input
from starmart.storage.ledger import LedgerDelta
from starmart.storage.revisions import UpsertTable
from starmart.storage.scratch import materialize, resolve_output_location
from starmart.storage.tables import Table, count_rows_per_day
from starmart.streaming.job import LedgerJob

_USER_KEY = ["user_id"]
_OBSERVATION_COLUMNS = ["user_id", "ts", "level"]


class PlanChanges(LedgerJob):
    """Track changes in each user's level between consecutive event timestamps.

    A user's state is one row per consecutive run on a plan, holding its last timestamp and the
    first timestamp of the next run. This is enough for events that arrive in order or match the
    current run. Any other event can split a run, so its adjacent observations are loaded from the
    ledger (same day) or from ``day_ends`` (the first and last observations of other days).
    """

    ledger_columns = "user_id int, ts bigint, level string"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.day_ends = Table(spark, f"{location}/day_ends", self.ledger_columns)
        self.runs = UpsertTable(
            spark,
            f"{location}/runs",
            "user_id int, level string, last_ts bigint, next_level string, next_ts bigint",
            _USER_KEY,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_user_events(stream).select(*_OBSERVATION_COLUMNS)

    def restate(self, delta: LedgerDelta) -> None:
        new_events = delta.rows.select(*_OBSERVATION_COLUMNS)
        self.day_ends.append(_get_daily_boundaries(new_events))
        stored_runs = materialize(self.runs.read_groups(new_events, delta.size))
        timelines = union_all(
            [
                new_events,
                _get_run_boundaries(stored_runs),
                *self._neighbours(delta.rows, stored_runs),
            ]
        )
        self.runs.revise(_compute_plan_runs(timelines))

    def result(self) -> DataFrame:
        """Return the stored plan changes."""
        return (
            self.runs.read()
            .dropna(subset="next_ts")
            .select(
                "user_id",
                F.col("next_ts").alias("change_ts"),
                F.col("last_ts").alias("previous_ts"),
                F.col("level").alias("from_level"),
                F.col("next_level").alias("to_level"),
            )
        )

    def _neighbours(self, new_events: DataFrame, runs: DataFrame) -> list[DataFrame]:
        """Load the stored observations needed to sequence out-of-order events."""
        ts = F.col("ts")
        user_day_key = [*_USER_KEY, "day"]
        current_runs = runs.groupBy(*_USER_KEY).agg(
            F.max("next_ts").alias("start_ts"),
            F.max("last_ts").alias("end_ts"),
            F.max_by("level", "last_ts").alias("current_level"),
        )
        has_level_conflict = (ts <= F.col("end_ts")) & (
            F.col("level") != F.col("current_level")
        )
        late_keys = materialize(
            lookup_join(new_events, current_runs, _USER_KEY)
            .filter((ts < F.col("start_ts")) | has_level_conflict)
            .select(*user_day_key)
        )
        if not (counts_by_day := count_rows_per_day(late_keys, F.col("day"))):
            return []
        n_late = sum(counts_by_day.values())
        return [
            rows_matching(
                self.ledger.read_days(counts_by_day), late_keys, n_late, user_day_key
            ).select(*_OBSERVATION_COLUMNS),
            _get_daily_boundaries(
                rows_matching(self.day_ends.read(), late_keys, n_late, _USER_KEY)
            ),
        ]


def _get_daily_boundaries(observations: DataFrame) -> DataFrame:
    """Return each user's first and last observation per day, breaking ties by maximum level."""
    observation = F.struct("ts", "level")
    first = F.max_by(observation, F.struct(F.bitwise_not("ts"), "level"))
    boundaries = observations.groupBy(*_USER_KEY, partition_date()).agg(
        F.array(first, F.max(observation)).alias("at")
    )
    return boundaries.select(*_USER_KEY, F.inline("at"))


def _compute_plan_runs(observations: DataFrame) -> DataFrame:
    return (
        with_next(get_levels_by_timestamp(observations), _USER_KEY, ["ts", "level"])
        .filter(~F.col("level").eqNullSafe(F.col("next.level")))
        .select(
            "user_id",
            "level",
            F.col("ts").alias("last_ts"),
            F.col("next.level").alias("next_level"),
            F.col("next.ts").alias("next_ts"),
        )
    )


def _get_run_boundaries(runs: DataFrame) -> DataFrame:
    """Return the observations at the boundaries of the stored runs."""
    ends = runs.select("user_id", "last_ts", "level")
    starts = runs.dropna(subset="next_ts").select("user_id", "next_ts", "next_level")
    return ends.union(starts).toDF(*_OBSERVATION_COLUMNS)


def stream_plan_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the log into a feed of upgrades and downgrades."""
    job = PlanChanges(spark, resolve_output_location(spark, output_dir, "plan_changes"))
    return job.catch_up(stream_input(spark, data_dir, "logdata"))
