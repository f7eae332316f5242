"""Delete all warehouse data for users who requested erasure."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_or_zero
from starmart.functions.events import user_id
from starmart.operators.frames import run_concurrently, union_all
from starmart.operators.joins import is_small_batch
from starmart.plans.refresh import open_warehouse, rebuild, refresh
from starmart.plans.staging import validate_new_records, stage_tables
from starmart.plans.steps import step
from starmart.plans.suppression import extract_user_id, suppress_users
from starmart.sources.inputs import build_load_settings, read_input, read_staging
from starmart.sources.validation import MALFORMED, get_rejected_records
from starmart.storage.scratch import materialize
from starmart.storage.tables import LoadPartitionedTable
from starmart.storage.warehouse import Warehouse

# The expression that extracts a row's user ID, for each table that contains user data.
USER_ID_EXPRESSIONS: dict[str, Callable[[], Column]] = {
    "logdata": user_id,
    "songplays": lambda: F.col("sp_user_id").cast("int"),
    "users": lambda: F.col("user_id"),
    "quarantine": lambda: F.when(F.col("reason") != MALFORMED, extract_user_id()),
}


class UserErasure:
    """Deletes the users listed in the ``userid`` column of ``requests`` from a warehouse."""

    def __init__(self, warehouse: Warehouse, requests: DataFrame):
        self.warehouse = warehouse
        self.users = materialize(
            requests.select(user_id().alias("requested")).dropna().distinct()
        )
        self._are_few = is_small_batch(self.users.count())
        self._partner = F.broadcast(self.users) if self._are_few else self.users

    def run(self) -> DataFrame:
        """Erase the requested users and return before and after row counts per table and user.

        All other rows are counted together under a null ``user_id``.

        Only affected load and date partitions are rewritten, and none of these users' rows remain
        in old copies or incomplete loads. Rerunning completes an interrupted erasure. Only the
        user IDs are retained, as a suppression list, so later loads and refreshes exclude them.
        """
        counts_before = materialize(self._counts("n_before"))
        with step("erase"):
            suppress_users(
                self.warehouse, self.users.selectExpr("string(requested) AS userid")
            )
            self.warehouse.discard_unpublished()
            erasure_tasks = (self._erase_log, self._erase_plays, self._erase_profiles)
            run_concurrently(self.warehouse.spark, *erasure_tasks)
        null_user = self.warehouse.spark.range(1).select(F.lit(None).cast("int"))
        report_keys = self.users.union(null_user).withColumn(
            "table_name", F.explode(F.lit(list(USER_ID_EXPRESSIONS)))
        )
        return (
            report_keys.unionByName(counts_before, allowMissingColumns=True)
            .unionByName(self._counts("n_after"), allowMissingColumns=True)
            .groupBy("table_name", F.col("requested").alias("user_id"))
            .agg(
                sum_or_zero("n_before").alias("n_before"),
                sum_or_zero("n_after").alias("n_after"),
            )
        )

    def _erase_log(self) -> None:
        staging = self.warehouse.staging("logdata")
        quarantine = self.warehouse.rejects("logdata")
        quarantine_loads = self._affected_loads("quarantine", quarantine)
        # Staging keeps its own copy of each load's rejects, which is only found via the quarantine.
        for load_no in quarantine_loads:
            staging.held_back(load_no).clear()
        affected = {
            "quarantine": (quarantine, quarantine_loads),
            "logdata": (staging, self._affected_loads("logdata", staging)),
        }
        for table_name, (table, loads) in affected.items():
            table.rewrite_loads(
                self._join(table_name, table.stored_rows(loads), "left_anti"), loads
            )

    def _affected_loads(
        self, table_name: str, table: LoadPartitionedTable
    ) -> list[int]:
        table.settle()
        df = table.stored_rows(range(1, self.warehouse.status().loads["logdata"] + 1))
        matching_loads = (
            self._join(table_name, df, "left_semi").select("load_no").distinct()
        )
        return [load_no for (load_no,) in matching_loads.collect()]

    def _erase_plays(self) -> None:
        fact = self.warehouse.published_star().fact
        fact.settle()
        affected_days = fact.days_of(self._join("songplays", fact.read(), "left_semi"))
        retained_plays = self._join(
            "songplays", fact.read_days(affected_days), "left_anti"
        )
        # A broadcast join avoids a shuffle, so the rows keep the partitioning they were read with.
        fact.rewrite_days(retained_plays, affected_days, by_time=self._are_few)

    def _erase_profiles(self) -> None:
        users = self.warehouse.table("users")
        users.settle()
        if not self._join("users", users.read(), "left_semi").isEmpty():
            users.rewrite(self._join("users", users.read(), "left_anti"))

    def _counts(self, count_column: str) -> DataFrame:
        def count_rows(table_name: str) -> DataFrame:
            is_warehouse_table = table_name != "quarantine"
            df = (
                self.warehouse.read(table_name)
                if is_warehouse_table
                else self.warehouse.read_rejects("logdata")
            )
            joined = self._join(table_name, df, "left").withColumn(
                "table_name", F.lit(table_name)
            )
            return joined.groupBy("table_name", "requested").agg(
                F.count("*").alias(count_column)
            )

        return union_all(map(count_rows, USER_ID_EXPRESSIONS))

    def _join(self, table_name: str, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            self._partner, USER_ID_EXPRESSIONS[table_name]() == F.col("requested"), how
        )


def user_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply erasure requests to staging, the fact table, the user dimension and the quarantine."""
    settings = build_load_settings(spark, data_dir, output_dir)
    warehouse = open_warehouse(spark, settings)
    if not any(warehouse.status().loads.values()):
        stage_tables(warehouse, *read_staging(spark, data_dir))
    if not warehouse.status().release:
        validated = materialize(validate_new_records(warehouse, settings, "logdata"))
        warehouse.rejects("logdata").load(1).replace(
            get_rejected_records(validated, "logdata")
        )
        rebuild(warehouse)
    return UserErasure(warehouse, read_input(spark, data_dir, "erasure_requests")).run()


def erased_user_suppression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse from raw JSON, excluding users who requested erasure."""
    settings = build_load_settings(spark, data_dir, output_dir)
    warehouse = open_warehouse(spark, settings)
    suppress_users(warehouse, read_input(spark, data_dir, "erasure_requests"))
    return refresh(warehouse, settings)
