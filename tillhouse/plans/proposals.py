"""Propose a validation suite by profiling earlier run dates, and evaluate it."""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, isnull, when

from tillhouse.config import LakeConfig, RunDate, parse_run_date
from tillhouse.errors import ConfigError
from tillhouse.functions.expectations import BETWEEN, IN_SET, NOT_NULL
from tillhouse.functions.money import is_finite
from tillhouse.operators.checks import Suite, load_suite
from tillhouse.plans.events import log_event
from tillhouse.plans.silver import read_silver
from tillhouse.plans.validation import check_silver_run
from tillhouse.schema import exactly
from tillhouse.sources.folders import create_text_file, exists, qualify_path
from tillhouse.sources.layers import read_silver_run
from tillhouse.sources.scratch import materialize_measured
from tillhouse.sources.tables import create_local_dataframe

RANGE_COLUMNS = ("quantity", "unit_price", "total_price")
SET_COLUMNS = ("country", "stock_code")
MAX_INLINE_VALUES = 50_000

TRIAL_SCHEMA = (
    "expectation_type string, col_name string, mostly double, min_value double, "
    "max_value double, set_size bigint, violations bigint, success boolean"
)


def run_proposal(
    spark: SparkSession,
    config: LakeConfig,
    output: str,
    run_date: RunDate | None = None,
) -> None:
    """Write a new suite file from silver rows before the run date that pass the quality gate."""
    run_date = parse_run_date(run_date)
    history_df = read_silver(spark, config).filter(col("ingest_date") < run_date)
    if not propose_suite(
        history_df, load_suite(config.suite_path(config.suite_name)), output
    ):
        raise ConfigError(f"silver has no sound row before {run_date}")
    log_event("quality", "propose_suite", run_date, path=output)


def propose_suite(
    lines_df: DataFrame,
    baseline_suite: Suite,
    path: str,
    max_inline_values: int = MAX_INLINE_VALUES,
) -> bool:
    """Write a suite profiled from rows that pass ``baseline_suite``; return False if none pass.

    The suite requires each column to meet its lowest non-null ratio across run dates, numbers to
    stay within their observed finite range, and countries and stock codes to match observed
    values. Sets larger than ``max_inline_values`` are never collected to the driver: they are
    written to a table next to the suite file and referenced by path.
    """
    spark = lines_df.sparkSession
    if exists(spark, path):
        raise ConfigError(f"the suite {path} exists already")
    valid_df = baseline_suite.with_memberships(lines_df).filter(
        baseline_suite.accepts(lines_df.schema)
    )
    columns = [name for name in lines_df.columns if name != "ingest_date"]
    numeric_cols = {name: col(name).cast("double") for name in RANGE_COLUMNS}
    finite_cols = {
        name: when(is_finite(value), value) for name, value in numeric_cols.items()
    }
    run_stats_df = valid_df.groupBy("ingest_date").agg(
        array(*(count(exactly(name)) / count("*") for name in columns)).alias("filled"),
        *(
            array(F.min(value), F.max(value)).alias(name)
            for name, value in finite_cols.items()
        ),
    )
    run_date_count, min_non_null_ratios, *ranges = run_stats_df.agg(
        count("*"),
        array(*(F.min(col("filled")[index]) for index in range(len(columns)))),
        *(array(F.min(col(name)[0]), F.max(col(name)[1])) for name in finite_cols),
    ).first()
    if not run_date_count:
        return False

    def build_value_set_kwargs(name: str) -> dict:
        distinct_df = valid_df.select(col(name).alias("value")).dropna().distinct()
        values_df, metrics = materialize_measured(
            distinct_df, "seen-values", size=count("*")
        )
        if metrics["size"] <= max_inline_values:
            return {
                "value_set": sorted(row.value for row in values_df.collect()),
                "meta": metrics,
            }
        table_path = f"{qualify_path(spark, path).removesuffix('.json')}.{name}"
        values_df.write.parquet(table_path)
        return {"value_table": table_path, "meta": metrics}

    checks = [
        (NOT_NULL, name, {"mostly": ratio})
        for name, ratio in zip(columns, min_non_null_ratios)
    ]
    checks += [
        (BETWEEN, name, {"min_value": min_value, "max_value": max_value})
        for name, (min_value, max_value) in zip(finite_cols, ranges, strict=True)
        if min_value is not None
    ]
    value_set_kwargs = {name: build_value_set_kwargs(name) for name in SET_COLUMNS}
    checks += [
        (IN_SET, name, kwargs)
        for name, kwargs in value_set_kwargs.items()
        if kwargs["meta"]["size"]
    ]
    expectations = [
        {"expectation_type": expectation_type, "kwargs": {"column": name, **kwargs}}
        for expectation_type, name, kwargs in checks
    ]
    create_text_file(spark, path, json.dumps({"expectations": expectations}, indent=2))
    return True


def evaluate_proposed_suite(
    spark: SparkSession, config: LakeConfig, run_date: date
) -> DataFrame:
    """Run a proposed suite on a run date and return per-check results without raising on failure.

    ``violations`` includes every null, even when the ``mostly`` threshold lets the check pass.
    """
    suite, excess_counts, _ = check_silver_run(spark, config, run_date)
    silver_df = read_silver_run(spark, config, run_date)
    null_counts = silver_df.agg(
        *(count_if(isnull(exactly(name))).alias(name) for name in silver_df.columns)
    ).first()
    rows = []
    for check, excess_count in zip(suite.checks, excess_counts, strict=True):
        thresholds = map(check.kwargs.get, ("mostly", "min_value", "max_value"))
        rows.append(
            (
                check.expectation_type,
                check.subject,
                *(
                    None if threshold is None else float(threshold)
                    for threshold in thresholds
                ),
                check.kwargs.get("meta", {}).get("size"),
                (
                    null_counts[check.subject]
                    if check.expectation_type == NOT_NULL
                    else excess_count
                ),
                excess_count == 0,
            )
        )
    return create_local_dataframe(spark, rows, TRIAL_SCHEMA)
