"""Queries that run the data lake jobs on the tables in a data directory.

Each query loads its table into a new scratch lake, runs the job for every run date, and
returns the job's stored output.
"""

from collections import Counter
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    posexplode,
)

from tillhouse.config import LakeConfig, RunDate
from tillhouse.functions.money import sum_finite, round_to_cents
from tillhouse.operators.checks import load_suite, suites_from_table
from tillhouse.operators.cleaning import standardize
from tillhouse.operators.marts import compute_rfm_snapshot
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.plans import bronze, history, proposals, silver, validation
from tillhouse.plans.chain import validate_and_publish, run_chains
from tillhouse.plans.compaction import compact_by_month
from tillhouse.plans.star import StarSchema
from tillhouse.schema import LINE_COLUMNS, SILVER_SCHEMA, TEXT_SCHEMA
from tillhouse.sources import layers
from tillhouse.sources.folders import qualify_path
from tillhouse.sources.scratch import new_scratch_config, new_scratch_path
from tillhouse.sources.tables import (
    latest_run_date,
    read_table,
    run_dates,
    create_local_dataframe,
    table_path,
)


def silver_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string-typed bronze rows and add line totals, keeping returns and invalid rows."""
    return standardize(read_table(spark, data_dir, "bronze_lines"))


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer from string-typed bronze data."""
    return _build_silver(spark, read_table(spark, data_dir, "bronze_lines"))


def silver_transform_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer from bronze data with an inferred schema."""
    return _build_silver(spark, read_table(spark, data_dir, "bronze_typed"))


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected bronze rows and return each with the first cleaning rule it fails."""
    config = new_scratch_config(spark)
    lines = read_table(spark, data_dir, "bronze_lines")
    silver.write_quarantine([lines], config, run_dates(lines))
    return silver.read_quarantine(spark, config)


def silver_rerun_one_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize silver by run date after rerunning the latest with ``customer_id`` required."""
    config = new_scratch_config(spark)
    lines = read_table(spark, data_dir, "bronze_typed")
    dates = layers.import_layer(lines, config, "bronze")
    silver.run_silver_dates(spark, config, dates)
    strict_rules = replace(
        config.rules, required=(*config.rules.required, "customer_id")
    )
    silver.run_silver_dates(spark, replace(config, rules=strict_rules), dates[-1:])
    return (
        silver.read_silver(spark, config, lines.schema)
        .groupBy("ingest_date")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("customer_id")).alias("guest_rows"),
            F.sum("quantity").alias("units"),
        )
    )


def silver_backfill_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from typed and all-string bronze deliveries and summarize by run date."""
    config = new_scratch_config(spark)
    for table in ("bronze_typed", "bronze_lines"):
        layers.import_delivery(read_table(spark, data_dir, table), config, table)
    if dates := layers.list_run_dates(spark, config, "bronze"):
        silver.backfill_silver(spark, config, dates[0], dates[-1])
    return (
        silver.read_silver(spark, config, SILVER_SCHEMA)
        .groupBy("ingest_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            F.sum("quantity").alias("units"),
            F.min("invoice_date").alias("first_sale"),
            F.max("invoice_date").alias("last_sale"),
        )
    )


def silver_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier run dates, upsert the latest, and return the current sales lines."""
    lines = read_table(spark, data_dir, "silver_lines")
    line_history = history.LineHistory(
        spark, new_scratch_path(spark, "line-history"), lines.schema
    )
    for first, last in _split_backlog_and_latest(lines):
        line_history.merge(lines.filter(col("ingest_date").between(first, last)))
    return line_history.read()


def silver_compact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver into one partition per sale month and return the stored rows."""
    source_path = table_path(data_dir, "silver_lines")
    return compact_by_month(
        spark, source_path, new_scratch_path(spark, "silver-by-month")
    )


def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every silver run date and return one row per check from the stored reports."""
    config = new_scratch_config(spark)
    dates = layers.import_layer(
        read_table(spark, data_dir, "silver_lines"), config, "silver"
    )
    run_chains(spark, config, dates, first_stage="validation", marts=())
    return (
        validation.read_validation_reports(spark, config)
        .select(
            "ingest_date", "success", posexplode("results").alias("index", "result")
        )
        .select(
            "ingest_date",
            (col("index") + 1).alias("check_no"),
            "result.expectation_type",
            col("result.kwargs.column").alias("col_name"),
            "result.kwargs.min_value",
            "result.success",
            col("success").alias("suite_success"),
        )
    )


def validate_silver_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the silver schema produced by each run date's deliveries and return the results."""
    settings = {
        "root": new_scratch_path(spark, "lake"),
        "quality": {"suite_name": "silver_schema"},
    }
    config = LakeConfig.from_dict(settings)
    for table in ("bronze_typed", "bronze_lines"):
        layers.import_delivery(read_table(spark, data_dir, table), config, table)
    dates = layers.list_run_dates(spark, config, "bronze")
    run_chains(spark, config, dates, first_stage="silver", marts=())
    return validation.read_checks_with_column_stats(spark, config)


def suite_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose checks from the earlier run dates and evaluate them on the latest."""
    config = new_scratch_config(spark)
    lines = read_table(spark, data_dir, "silver_lines")
    gate_suite = load_suite(config.suite_path(config.suite_name))
    latest_date = latest_run_date(lines)
    config = replace(
        config, suite_dir=qualify_path(spark, config.root), suite_name="proposed"
    )
    prior_lines = lines.filter(col("ingest_date") < lit(latest_date))
    if not proposals.propose_suite(
        prior_lines, gate_suite, config.suite_path(config.suite_name)
    ):
        return create_local_dataframe(spark, [], proposals.TRIAL_SCHEMA)
    layers.import_layer(
        lines.filter(col("ingest_date") == latest_date), config, "silver"
    )
    return proposals.evaluate_proposed_suite(spark, config, latest_date)


def customer_rfm_at_date(
    spark: SparkSession, data_dir: str, snapshot_date: RunDate = "2025-03-01"
) -> DataFrame:
    """Compute each customer's RFM metrics over all lines, relative to ``snapshot_date``."""
    return compute_rfm_snapshot(
        read_table(spark, data_dir, "silver_lines"), snapshot_date
    )


def gold_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time daily mart from earlier run dates, then apply the latest incrementally."""
    lines = read_table(spark, data_dir, "silver_lines")
    mart = history.AllTimeDailyRevenue(spark, new_scratch_path(spark, "daily-revenue"))
    for first, last in _split_backlog_and_latest(lines):
        mart.apply(lines, first, last)
    return mart.read()


def gold_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return lifetime RFM snapshots, building the latest from the previous one."""
    lines = read_table(spark, data_dir, "silver_lines")
    path = new_scratch_path(spark, "rfm")
    dates = run_dates(lines)
    history.store_rfm_snapshots(lines, path, dates[:-1] or dates)
    if len(dates) > 1:
        history.add_rfm_snapshot(lines, path, dates[-1], previous=dates[-2])
    return history.read_rfm_snapshots(spark, path, lines.schema)


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier run dates, then the latest, and return facts joined to their dimensions."""
    lines = read_table(spark, data_dir, "silver_lines")
    star = StarSchema(spark, new_scratch_path(spark, "star"), lines.schema)
    for first, last in _split_backlog_and_latest(lines):
        star.load(lines.filter(col("ingest_date").between(first, last)))
    return star.read()


def _build_silver(spark: SparkSession, lines: DataFrame) -> DataFrame:
    config = new_scratch_config(spark)
    silver.run_silver_dates(spark, config, layers.import_layer(lines, config, "bronze"))
    return silver.read_silver(spark, config, standardize(lines).schema)


def _split_backlog_and_latest(lines: DataFrame) -> list[tuple[date, date]]:
    """Return inclusive ranges for the earlier run dates and the latest, omitting empty ranges."""
    dates = run_dates(lines)
    return [(batch[0], batch[-1]) for batch in (dates[:-1], dates[-1:]) if batch]
