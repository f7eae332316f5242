"""The command line: manage a warehouse, query it, or run one job on a data folder."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.incremental.compaction import compact_partitions
from starmart.incremental.erasure import UserErasure
from starmart.incremental.rollback import roll_back_load
from starmart.jobs import JOBS
from starmart.plans import refresh
from starmart.plans.evolution import add_log_column, replay_quarantine, widen_log_column
from starmart.plans.steps import StepFailedError
from starmart.quality.migration import compare_facts
from starmart.schemas import text
from starmart.session import build_session
from starmart.settings import Settings
from starmart.streaming.loading import stream_log_to_warehouse

WAREHOUSE_COMMANDS = {
    "reset": "drop the seven tables and create them empty",
    "load": "append the files not loaded before and extend the star schema",
    "follow": "stream arriving log files into staging and the star schema",
    "rebuild": "build the star schema anew from staging, or resume a build that stopped",
    "compact": "merge the small files that loads have left in the fact table",
    "erase": "remove the users named in a table of requests",
    "withdraw": "take one load of the log back out of staging and the star schema",
    "add-column": "give the staged log a text column that later loads fill",
    "widen": "raise a byte limit of the staged log and load the quarantined lines that now fit",
    "refresh": "reset, load everything, build and report",
    "report": "count the tables and answer the business questions",
    "compare": "count per day how the fact table differs from another warehouse's",
    "sql": "run a Spark SQL query over the seven tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    handler = _run_job if arguments.command == "run" else _run_warehouse_command
    try:
        result = handler(build_session(arguments.master), arguments)
    except StepFailedError:
        logging.getLogger(__name__).exception("%s did not finish", arguments.command)
        return 1
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=False)
    return 0


def _run_warehouse_command(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    settings = Settings.from_file(arguments.settings)
    warehouse = refresh.open_warehouse(spark, settings)
    match arguments.command:
        case "reset":
            return refresh.reset_and_describe(warehouse)
        case "load":
            return refresh.load(warehouse, settings)
        case "follow":
            return stream_log_to_warehouse(warehouse, settings, arguments.every)
        case "rebuild":
            refresh.rebuild(warehouse)
            return refresh.count_warehouse_rows(warehouse)
        case "compact":
            return compact_partitions(warehouse.published_star().fact)
        case "erase":
            return UserErasure(warehouse, spark.read.parquet(arguments.requests)).run()
        case "withdraw":
            return roll_back_load(warehouse, arguments.load_no)
        case "add-column":
            column = text(arguments.column, arguments.max_bytes)
            add_log_column(warehouse, column, arguments.json_path)
            return warehouse.read("logdata").limit(0)
        case "widen":
            widen_log_column(warehouse, arguments.column, arguments.max_bytes)
            return replay_quarantine(warehouse, settings)
        case "refresh":
            return refresh.refresh(warehouse, settings)
        case "report":
            return refresh.report(warehouse)
        case "compare":
            return compare_facts(
                spark.read.parquet(arguments.export), warehouse.read("songplays")
            )
        case _:
            warehouse.create_views()
            return spark.sql(arguments.query)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = JOBS[arguments.job]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, arguments.data_dir, arguments.output_dir)
    return job(spark, arguments.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--save", metavar="DIR", help="write the result to a new Parquet folder"
    )
    common.add_argument(
        "--show", metavar="N", type=int, default=100, help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, summary in WAREHOUSE_COMMANDS.items():
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        subparser.add_argument(
            "settings", help="TOML file with the warehouse and source locations"
        )
        if name == "sql":
            subparser.add_argument("query")
        if name == "compare":
            subparser.add_argument(
                "export", help="Parquet folder with the other fact table's rows"
            )
        if name == "erase":
            subparser.add_argument(
                "requests", help="Parquet table with a column userid"
            )
        if name == "withdraw":
            subparser.add_argument(
                "load_no", type=int, help="as in staging/logdata/load_no=<n>"
            )
        if name in ("add-column", "widen"):
            subparser.add_argument("column")
            subparser.add_argument(
                "max_bytes", type=int, help="the limit in UTF-8 bytes"
            )
        if name == "add-column":
            subparser.add_argument("json_path", help="such as $['appVersion']")
        if name == "follow":
            subparser.add_argument(
                "--every", help="keep running at this interval, e.g. '5 minutes'"
            )

    subparsers.add_parser("jobs", help="list the jobs that 'run' knows")
    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run one job on a data folder"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "data_dir", help="folder with the input tables as <table>.parquet"
    )
    run_parser.add_argument(
        "--output-dir", help="where the job keeps its tables, if it stores any"
    )
    return parser
