"""Streaming versions of the staging and fact table loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.events import is_play
from starmart.functions.times import event_date
from starmart.plans.build import extend_fact
from starmart.plans.refresh import extend
from starmart.plans.staging import validate_log_lines, get_committed_files, write_load
from starmart.schemas import LOGDATA_SCHEMA, SONGPLAY_VALUES
from starmart.settings import RejectPolicy, Settings
from starmart.sources.inputs import read_input, stream_input
from starmart.sources.path_map import JsonPath, read_path_map
from starmart.sources.records import extract_new_lines, stream_lines
from starmart.sources.validation import ACCEPTED
from starmart.storage.fact_table import FactTable
from starmart.storage.scratch import resolve_output_location
from starmart.storage.warehouse import Warehouse
from starmart.streaming.job import StreamJob


class LogIngest(StreamJob):
    """Ingest ``stream_lines`` output into the log staging table of the warehouse at ``location``.

    Each micro-batch is one load, visible only once committed. Files that are already loaded are
    skipped, so every line is stored exactly once, even after a batch replay or an earlier bulk
    load. With ``extend_star``, the star schema is also updated incrementally.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        paths: Mapping[str, JsonPath],
        on_reject: RejectPolicy = RejectPolicy.SKIP_RECORD,
        extend_star: bool = False,
    ):
        super().__init__(spark, location)
        self.warehouse = Warehouse(spark, location)
        self.paths = paths
        self.on_reject = on_reject
        self.extend_star = extend_star

    def progress_folder(self) -> str:
        # A reset empties the warehouse, so use a new checkpoint to reprocess the whole stream.
        return (
            f"{super().progress_folder()}/after_reset_{self.warehouse.status().resets}"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines_df = extract_new_lines(
            batch, get_committed_files(self.warehouse, "logdata")
        )
        validated_df = validate_log_lines(self.warehouse, lines_df, self.paths)
        write_load(self.warehouse, "logdata", validated_df, self.on_reject)
        self.warehouse.complete_loads("logdata")
        if self.extend_star:
            extend(self.warehouse)

    def result(self) -> DataFrame:
        """Count accepted lines by day and page, and rejected lines by reason."""
        accepted_df = self.warehouse.read("logdata").select(
            F.lit(ACCEPTED).alias("outcome"), event_date().alias("event_date"), "page"
        )
        rejected_df = self.warehouse.read_rejects("logdata").select(
            F.col("reason").alias("outcome")
        )
        lines_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        return lines_df.groupBy(*lines_df.columns).agg(F.count("*").alias("n_lines"))


class SongplayLoad(StreamJob):
    """Match streamed plays to the song catalogue, deduplicate, and append them to a fact table."""

    def __init__(self, spark: SparkSession, location: str, songs: DataFrame):
        super().__init__(spark, location)
        self.songs = songs
        self.fact = FactTable(spark, f"{location}/songplays")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_play())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        extend_fact(self.fact, batch, self.songs)

    def result(self) -> DataFrame:
        """Return the fact rows without their surrogate keys."""
        return self.fact.read().select(*SONGPLAY_VALUES)


def stream_log_to_warehouse(
    warehouse: Warehouse, settings: Settings, trigger_interval: str | None = None
) -> DataFrame:
    """Stream the log directory into staging and the star schema, and return the line counts.

    With a ``trigger_interval`` such as "5 minutes", it polls for new files until stopped.
    """
    spark = warehouse.spark
    paths = read_path_map(spark, settings.log_path_map, LOGDATA_SCHEMA)
    job = LogIngest(
        spark, warehouse.location, paths, settings.on_reject, extend_star=True
    )
    job.start(
        stream_lines(spark, settings.log_data), trigger_interval
    ).awaitTermination()
    return job.result()


def stream_songplays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream new log files into a fact table and return its rows."""
    location = resolve_output_location(spark, output_dir, "songplay_load")
    job = SongplayLoad(spark, location, read_input(spark, data_dir, "songs"))
    return job.catch_up(stream_input(spark, data_dir, "logdata"))
