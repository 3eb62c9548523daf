"""Validation jobs: run a check suite and write its report before raising on failure."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    posexplode,
)

from tillhouse.config import LakeConfig, RunDate, parse_run_date
from tillhouse.errors import QualityGateError
from tillhouse.operators.checks import Suite, load_suite
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.plans.events import log_event
from tillhouse.plans.gold import MARTS, read_mart
from tillhouse.schema import HEADER_NAMES, exactly
from tillhouse.sources.layers import read_silver_run, list_run_dates
from tillhouse.sources.reports import read_reports, write_report, write_suite_reports
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import create_local_dataframe


def run_validation(
    spark: SparkSession, config: LakeConfig, run_date: RunDate | None = None
) -> dict:
    """Validate a silver run date in one scan and overwrite its report.

    Raises ``QualityGateError`` if a check fails. Empty input passes unless the suite requires rows.
    """
    run_date = parse_run_date(run_date)
    suite, violations, report = check_silver_run(spark, config, run_date)
    if not report["success"]:
        failures = list(map(str, compress(suite.checks, violations)))
        raise QualityGateError(run_date, failures, config.report_path(run_date))
    return report


def check_silver_run(
    spark: SparkSession, config: LakeConfig, run_date: date
) -> tuple[Suite, list[int], dict]:
    """Write a run date's validation report; return the suite, violations per check and report."""
    suite = load_suite(config.suite_path(config.suite_name))
    silver = read_silver_run(spark, config, run_date)
    suite.require_usable(silver.schema)
    prepared_df = suite.prepared(silver)
    row_count, violations = prepared_df.agg(
        count("*"), suite.violations(prepared_df.schema)
    ).first()
    report = suite.report(config.dataset_name("quality"), run_date, violations)
    path = config.report_path(run_date)
    write_report(spark, report, path)
    log_event("quality", "run_checks", run_date, rows=row_count, violations=violations)
    log_event("quality", "write_report", run_date, path=path, success=report["success"])
    return suite, violations, report


def read_validation_reports(spark: SparkSession, config: LakeConfig) -> DataFrame:
    """Read the silver validation report for every run date that has one."""
    run_dates = list_run_dates(spark, config, "quality")
    return read_reports(spark, map(config.report_path, run_dates))


def read_checks_with_column_stats(spark: SparkSession, config: LakeConfig) -> DataFrame:
    """Join each stored check result to its column's type and null count in that silver run."""

    def get_column_stats(run_date: date) -> list[tuple]:
        silver = read_silver_run(spark, config, run_date)
        null_counts = silver.agg(
            *(count_if(isnull(exactly(c))) for c in silver.columns)
        ).first()
        return [
            (run_date, *column, n)
            for column, n in zip(silver.dtypes, null_counts, strict=True)
        ]

    run_dates = list_run_dates(spark, config, "silver")
    stats_per_run = run_in_parallel(
        spark, get_column_stats, run_dates, config.parallel_runs
    )
    column_stats = create_local_dataframe(
        spark,
        [row for run_stats in stats_per_run for row in run_stats],
        "ingest_date date, col_name string, stored_type string, null_count bigint",
    )
    checks = (
        read_validation_reports(spark, config)
        .select("ingest_date", posexplode("results").alias("index", "result"))
        .select("ingest_date", (col("index") + 1).alias("check_no"), "result.*")
        .withColumn("col_name", col("kwargs.column"))
        .replace(HEADER_NAMES, subset="col_name")
    )
    id_columns = ["ingest_date", "check_no", "expectation_type", "col_name"]
    return checks.join(column_stats, ["ingest_date", "col_name"], "left").select(
        *id_columns, "stored_type", "null_count", "success"
    )


def run_mart_validation(
    spark: SparkSession, config: LakeConfig, run_date: RunDate
) -> None:
    """Validate a run date's stored marts against their suites and raise if any check fails."""
    run_date = parse_run_date(run_date)
    marts = {mart.name: read_mart(spark, config, mart, [run_date]) for mart in MARTS}
    suite_names = map(config.mart_suite, marts)
    suites = {name: load_suite(config.suite_path(name)) for name in suite_names}
    results = check_marts(spark, config, marts, suites, [run_date])
    failures = [
        f"{row.suite_name}#{row.check_no}"
        for row in results.collect()
        if not row.success
    ]
    if failures:
        raise QualityGateError(
            run_date, sorted(failures), config.run_path("quality", run_date)
        )


def check_marts(
    spark: SparkSession,
    config: LakeConfig,
    marts: Mapping[str, DataFrame],
    suites: Mapping[str, Suite],
    run_dates: Sequence[date],
) -> DataFrame:
    """Write a report per run date and mart suite, and return one row per check.

    Each mart is aggregated once for all run dates. A run date with no mart rows is validated as
    an empty table. A check that cannot be evaluated fails.
    """
    dates_df = create_local_dataframe(
        spark, [(run_date,) for run_date in run_dates], "ds date"
    )
    mart_suites = {
        name: suites.get(name, Suite(name)) for name in map(config.mart_suite, marts)
    }

    def check_mart(mart_name: str) -> DataFrame:
        mart_df = marts[mart_name]
        suite = mart_suites[config.mart_suite(mart_name)]
        schema = mart_df.drop("ds").schema
        prepared_df = suite.prepared(mart_df, "ds")
        counts_df = prepared_df.groupBy("ds").agg(
            count("*").alias("mart_rows"),
            suite.violations(prepared_df.drop("ds").schema).alias("violations"),
        )
        [violations_if_empty] = mart_df.limit(0).agg(suite.violations(schema)).first()
        violations = coalesce(
            "violations", lit(violations_if_empty).cast("array<bigint>")
        )
        return dates_df.join(counts_df, "ds", "left").select(
            "ds",
            lit(suite.name).alias("suite"),
            coalesce("mart_rows", lit(0)).alias("mart_rows"),
            suite.results(violations).alias("results"),
        )

    mart_results = run_in_parallel(spark, check_mart, marts)
    results = materialize(reduce(DataFrame.unionByName, mart_results), "mart-checks")
    dataset = config.dataset_name("quality")
    reports = [
        mart_suites[row.suite].report(dataset, row.ds, row.violations)
        for row in results.select("ds", "suite", "results.violations").collect()
    ]
    write_suite_reports(spark, reports, config.layer_path("quality"))
    return results.select("ds", "mart_rows", inline("results")).select(
        "ds", "suite_name", "check_no", "mart_rows", "violations", "success"
    )
