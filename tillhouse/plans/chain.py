"""Orchestrate the bronze, silver, validation and gold stages, and resume interrupted runs."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillhouse.config import LakeConfig, RunDate, parse_run_date
from tillhouse.errors import ConfigError, QualityGateError
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.plans.bronze import run_bronze
from tillhouse.plans.events import log_event
from tillhouse.plans.gold import MARTS, Mart, run_gold, run_gold_dates
from tillhouse.plans.silver import run_silver
from tillhouse.plans.validation import run_validation
from tillhouse.sources.csv_files import delivered_at
from tillhouse.sources.folders import get_last_modified_time, get_commit_time
from tillhouse.sources.layers import list_run_dates_between, list_run_dates
from tillhouse.sources.reports import read_reports, stored_verdicts

# Gold is not a valid starting stage: data must pass the quality gate before it is published.
FIRST_STAGES = ("bronze", "silver", "validation")


def run_chain(
    spark: SparkSession,
    config: LakeConfig,
    run_date: RunDate | None = None,
    *,
    first_stage: str = "bronze",
    resume: bool = False,
    marts: Sequence[Mart] = MARTS,
) -> list[str]:
    """Run the pipeline stages in order for one run date, each reading the stored upstream layer.

    An error or failed check stops downstream stages. With ``resume``, an output is skipped if it
    was committed no earlier than its input; all other outputs are rewritten. Returns the names
    of the executed stages.
    """
    run_date = parse_run_date(run_date)
    if first_stage not in FIRST_STAGES:
        raise ConfigError(
            f"the chain starts at one of {FIRST_STAGES}, not at {first_stage!r}"
        )
    selected_stages = FIRST_STAGES[FIRST_STAGES.index(first_stage) :]
    bronze_path = config.run_path("bronze", run_date)
    silver_path = config.run_path("silver", run_date)
    report_path = config.report_path(run_date)
    executed_stages: list[str] = []

    def needs_run(output_path: str, input_path: str | None = None) -> bool:
        """Check whether the output must be written. The input defaults to the raw files."""
        if (
            not resume
            or executed_stages
            or (output_time := get_commit_time(spark, output_path)) is None
        ):
            return True
        input_time = (
            get_commit_time(spark, input_path)
            if input_path
            else delivered_at(spark, config, run_date)
        )
        return output_time < (input_time or 0)

    if "bronze" in selected_stages and needs_run(bronze_path):
        run_bronze(spark, config, run_date)
        executed_stages.append("bronze")
    if "silver" in selected_stages and needs_run(silver_path, bronze_path):
        run_silver(spark, config, run_date)
        executed_stages.append("silver")
    if (
        needs_run(report_path, silver_path)
        or read_reports(spark, [report_path]).filter("success").isEmpty()
    ):
        run_validation(spark, config, run_date)
        executed_stages.append("validation")
    if pending_marts := [
        mart
        for mart in marts
        if needs_run(config.mart_path(mart.name, run_date), report_path)
    ]:
        run_gold(spark, config, run_date, pending_marts)
        executed_stages.append("gold")
    return executed_stages


def run_chains(
    spark: SparkSession, config: LakeConfig, run_dates: Iterable[date], **options
) -> list[QualityGateError]:
    """Run the pipeline for several run dates concurrently, passing ``options`` to ``run_chain``.

    Validation failures are collected and returned without blocking other run dates.
    """

    def try_run_chain(run_date: date) -> QualityGateError | None:
        try:
            run_chain(spark, config, run_date, **options)
        except QualityGateError as failure:
            return failure
        return None

    results = run_in_parallel(spark, try_run_chain, run_dates, config.parallel_runs)
    return [failure for failure in results if failure is not None]


def catch_up(
    spark: SparkSession, config: LakeConfig, first: RunDate, last: RunDate
) -> None:
    """Resume the pipeline for every raw run date from ``first`` to ``last``, e.g. after an outage.

    Completed stages are skipped. The earliest validation failure, if any, is raised after the
    other run dates finish.
    """
    if config.raw_path is not None:
        raise ConfigError(
            "catching up needs run date folders in the raw layer, not a raw_path"
        )
    run_dates = list_run_dates_between(spark, config, "raw", first, last)
    if failures := run_chains(spark, config, run_dates, resume=True):
        raise failures[0]


def backfill_gold(
    spark: SparkSession, config: LakeConfig, first: RunDate, last: RunDate
) -> None:
    """Validate and publish every silver run date from ``first`` to ``last``.

    The earliest validation failure, if any, is raised after the passing run dates are published.
    """
    run_dates = list_run_dates_between(spark, config, "silver", first, last)
    if failures := validate_and_publish(spark, config, run_dates):
        raise failures[0]


def validate_and_publish(
    spark: SparkSession, config: LakeConfig, run_dates: Sequence[date]
) -> list[QualityGateError]:
    """Validate run dates, build marts for the passing ones in one batch and return the failures."""
    failures = run_chains(spark, config, run_dates, first_stage="validation", marts=())
    failed_dates = {failure.run_date for failure in failures}
    run_gold_dates(spark, config, [day for day in run_dates if day not in failed_dates])
    return failures


def refresh_gold(spark: SparkSession, config: LakeConfig) -> dict[date, str]:
    """Refresh stale gold partitions from silver, logging and returning the action per run date.

    A run date is stale if its silver data is newer than its validation report, or if it passed
    and a mart is missing or older than its silver data. Stale dates are revalidated: passing dates
    are ``built`` or ``rebuilt``, and failing dates are ``blocked``, or ``withdrawn`` if they
    already had marts. All other run dates are left unchanged and returned as ``kept``.
    """
    run_dates = list_run_dates(spark, config, "silver")
    published_dates = list_run_dates(spark, config, "gold")
    passed_by_date = stored_verdicts(spark, map(config.report_path, run_dates))

    def is_stale(day: date) -> bool:
        mart_paths = [
            config.mart_path(mart.name, day)
            for mart in MARTS
            if passed_by_date.get(day)
        ]
        commit_times = [
            get_commit_time(spark, path)
            for path in (config.report_path(day), *mart_paths)
        ]
        return None in commit_times or min(commit_times) < (
            get_last_modified_time(spark, config.run_path("silver", day)) or 0
        )

    stale_dates = list(filter(is_stale, run_dates))
    failed_dates = {
        failure.run_date for failure in validate_and_publish(spark, config, stale_dates)
    }
    actions = dict.fromkeys(run_dates, "kept")
    for day in stale_dates:
        action_if_new, action_if_published = (
            ("blocked", "withdrawn") if day in failed_dates else ("built", "rebuilt")
        )
        actions[day] = action_if_published if day in published_dates else action_if_new
        log_event("gold", "refresh", day, action=actions[day])
    return actions
