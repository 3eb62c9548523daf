"""Command-line interface with one subcommand per job, for a scheduler or ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillhouse import plans
from tillhouse.catalogue import QUERIES
from tillhouse.config import LakeConfig, parse_run_date
from tillhouse.errors import ConfigError, QualityGateError
from tillhouse.plans.chain import FIRST_STAGES
from tillhouse.plans.compaction import MAX_ROWS_PER_FILE
from tillhouse.plans.events import EVENT_LOGGER
from tillhouse.session import start_session
from tillhouse.streaming.feeds import FEEDS

# Unhandled exceptions exit with Python's default code 1, the only failure worth retrying.
EXIT_CONFIG_ERROR = 2
EXIT_CHECKS_FAILED = 3

# Subcommand -> (job, whether the run date is required, help text).
_DATED_JOBS = {
    "run": (plans.run_chain, False, "run bronze, silver, validate and gold in order"),
    "bronze": (plans.run_bronze, False, "load a run date's CSV files into bronze"),
    "silver": (plans.run_silver, False, "type, filter and deduplicate a run date"),
    "quarantine": (
        plans.run_quarantine,
        False,
        "store the bronze rows that silver rejects",
    ),
    "validate": (
        plans.run_validation,
        False,
        "check a silver run date and store the report",
    ),
    "gold": (plans.run_gold, True, "build the four marts of a run date"),
    "validate-gold": (plans.run_mart_validation, True, "check a run date's marts"),
    "propose-suite": (
        plans.run_proposal,
        False,
        "write a suite from the run dates before one",
    ),
    "history": (
        plans.run_history,
        False,
        "fold a silver run date into the all-time tables",
    ),
    "star": (plans.run_star, False, "load a silver run date into the star schema"),
    "report": (
        plans.run_report,
        False,
        "store a report or a model's output as of a run date",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code. Events are logged to stdout as JSON lines."""
    options = vars(_build_parser().parse_args(argv))
    command, job, spark_ui = (
        options.pop(name) for name in ("command", "job", "spark_ui")
    )
    stdout_handler = logging.StreamHandler(sys.stdout)
    EVENT_LOGGER.addHandler(stdout_handler)
    EVENT_LOGGER.setLevel(logging.INFO)
    try:
        if "config" in options:
            options["config"] = LakeConfig.from_file(options["config"])
        job(
            start_session(f"tillhouse-{command}", {"spark.ui.enabled": spark_ui}),
            **options,
        )
    except (ConfigError, QualityGateError) as error:
        print(f"tillhouse {command}: {error}", file=sys.stderr)
        return (
            EXIT_CONFIG_ERROR if isinstance(error, ConfigError) else EXIT_CHECKS_FAILED
        )
    finally:
        EVENT_LOGGER.removeHandler(stdout_handler)
    return 0


def _run_query(spark: SparkSession, name: str, tables: str, output: str | None) -> None:
    result_df = QUERIES[name](spark, tables)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def _run_stream(
    spark: SparkSession, name: str, tables: str, folder: str, every: str | None
) -> None:
    FEEDS[name].open(spark, tables, folder).start(every).awaitTermination()


def _run_erasure(spark: SparkSession, config: LakeConfig, requests: str) -> None:
    plans.erase_customers(spark, config, spark.read.parquet(requests))


def _parse_run_date_arg(text: str) -> date:
    try:
        return parse_run_date(text)
    except ConfigError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_choice_argument(
    subparser: argparse.ArgumentParser, choices: Mapping[str, Callable]
) -> None:
    """Add a positional ``name`` argument and list each choice's docstring summary in the help."""
    subparser.add_argument(
        "name", choices=list(choices), metavar="NAME", help="see below"
    )
    summaries = {
        name: inspect.getdoc(func).splitlines()[0] for name, func in choices.items()
    }
    subparser.epilog = "\n".join(
        f"{name}\n    {summary}" for name, summary in summaries.items()
    )
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run a job on a retail lake."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_subcommand(
        name: str, job: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--spark-ui", action="store_true", help="serve Spark's web page"
        )
        subparser.set_defaults(job=job)
        return subparser

    for name, (job, requires_date, help_text) in _DATED_JOBS.items():
        add_subcommand(name, job, help_text).add_argument(
            "--date",
            "--ds",
            dest="run_date",
            type=_parse_run_date_arg,
            required=requires_date,
            help="run date as yyyy-MM-dd"
            + ("" if requires_date else " (default: today)"),
        )
    run_parser = subparsers.choices["run"]
    run_parser.add_argument("--first-stage", choices=FIRST_STAGES, default="bronze")
    run_parser.add_argument(
        "--resume", action="store_true", help="keep what is already finished"
    )
    _add_choice_argument(
        subparsers.choices["report"],
        {name: report.build for name, report in plans.REPORTS.items()},
    )
    subparsers.choices["propose-suite"].add_argument(
        "--output", required=True, help="new JSON file"
    )

    for backfill_parser in (
        add_subcommand(
            "catch-up",
            plans.catch_up,
            "finish the chain for a range of delivered run dates",
        ),
        add_subcommand(
            "backfill", plans.backfill_silver, "rebuild silver for a range of run dates"
        ),
        add_subcommand(
            "backfill-gold",
            plans.backfill_gold,
            "validate and publish a range of run dates",
        ),
    ):
        backfill_parser.add_argument(
            "--first", type=_parse_run_date_arg, required=True, help="first run date"
        )
        backfill_parser.add_argument(
            "--last", type=_parse_run_date_arg, required=True, help="last run date"
        )

    add_subcommand(
        "refresh-gold",
        plans.refresh_gold,
        "validate and rebuild the dates whose silver changed",
    )
    compact_parser = add_subcommand(
        "compact", plans.compact_silver, "copy silver into one folder per month of sale"
    )
    compact_parser.add_argument(
        "--target", required=True, help="a new folder, or an earlier copy"
    )
    compact_parser.add_argument(
        "--max-rows-per-file", type=int, default=MAX_ROWS_PER_FILE
    )
    erase_parser = add_subcommand(
        "erase",
        _run_erasure,
        "remove customers from the raw files, the layers and the marts",
    )
    erase_parser.add_argument(
        "--requests", required=True, help="Parquet with a customer_id column"
    )

    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--config", required=True, help="YAML or JSON configuration file"
        )

    query_parser = add_subcommand(
        "query",
        _run_query,
        "run a query over a folder of Parquet tables, without a lake",
    )
    query_parser.add_argument(
        "--output", help="new folder for the result (default: show a few rows)"
    )
    _add_choice_argument(query_parser, QUERIES)

    stream_parser = add_subcommand(
        "stream",
        _run_stream,
        "keep a live table current as files are added to its input",
    )
    stream_parser.add_argument(
        "--folder", required=True, help="where the table and its progress lie"
    )
    stream_parser.add_argument(
        "--every", help='such as "1 minute" (default: stop when caught up)'
    )
    _add_choice_argument(
        stream_parser, {name: feed.build for name, feed in FEEDS.items()}
    )

    for subparser in (query_parser, stream_parser):
        subparser.add_argument(
            "--tables", required=True, help="folder with <table>.parquet"
        )
    return parser
