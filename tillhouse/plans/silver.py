"""Silver job: cast, filter and deduplicate the bronze rows for a run date."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.config import LakeConfig, RunDate, parse_run_date
from tillhouse.operators import cleaning
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.plans.events import log_event
from tillhouse.schema import LINE_COLUMNS, SILVER_SCHEMA, TEXT_SCHEMA
from tillhouse.sources import layers

QUARANTINE_SCHEMA = (
    f"{TEXT_SCHEMA}, ingest_date date, failed_column string, reason string"
)


def run_silver(
    spark: SparkSession, config: LakeConfig, run_date: RunDate | None = None
) -> dict[str, int]:
    """Overwrite the run date's silver partition; log and return the row count after each stage.

    The job uses one scan, one shuffle and one write. Counts are observed in the same pass.
    """
    run_date = parse_run_date(run_date)
    observation = Observation()
    silver = cleaning.clean_with_counts(
        read_typed_bronze(spark, config, run_date), config.rules, observation
    )
    path = config.run_path("silver", run_date)
    layers.overwrite_writer(silver.withColumnsRenamed(config.stored_names)).parquet(
        path
    )

    counts = observation.get
    for stage in cleaning.STAGES:
        log_event("silver", stage, run_date, rows=counts[stage])
    log_event("silver", "write_done", run_date, path=path)
    return counts


def read_typed_bronze(
    spark: SparkSession, config: LakeConfig, *run_dates: date
) -> DataFrame:
    """Read and cast the run dates' bronze rows without filtering, so returns are included."""
    deliveries = layers.read_deliveries(spark, config, *run_dates)
    return cleaning.standardize(
        cleaning.union_with_common_types(deliveries, config.customer_id_as_text)
    )


def backfill_silver(
    spark: SparkSession, config: LakeConfig, first: RunDate, last: RunDate
) -> list[date]:
    """Run silver for every bronze run date from ``first`` to ``last`` and return those dates.

    Bronze schemas drift between run dates, so customer IDs are written as strings to give
    all partitions the same schema.
    """
    run_dates = layers.list_run_dates_between(spark, config, "bronze", first, last)
    run_silver_dates(spark, replace(config, customer_id_as_text=True), run_dates)
    return run_dates


def run_silver_dates(
    spark: SparkSession, config: LakeConfig, run_dates: Iterable[date]
) -> None:
    run_in_parallel(
        spark, partial(run_silver, spark, config), run_dates, config.parallel_runs
    )


def read_silver(
    spark: SparkSession, config: LakeConfig, schema: StructType | str | None = None
) -> DataFrame:
    """Read all silver partitions into one DataFrame.

    Column names and types may differ between run dates; customer IDs are then read as strings.
    If all partitions share a schema, pass it as ``schema`` to avoid inspecting each one.
    """
    run_dates = layers.list_run_dates(spark, config, "silver")
    if schema or not run_dates:
        return layers.read_partitions(
            spark, config.layer_path("silver"), schema or SILVER_SCHEMA
        )
    silver_dfs = [df for _, df in layers.read_silver_runs(spark, config, run_dates)]
    return cleaning.union_with_common_types(silver_dfs)


def run_quarantine(
    spark: SparkSession, config: LakeConfig, run_date: RunDate | None = None
) -> None:
    """Overwrite the run date's quarantine partition with the bronze rows that silver rejects."""
    run_date = parse_run_date(run_date)
    write_quarantine(
        layers.read_deliveries(spark, config, run_date), config, [run_date]
    )
    log_event(
        "quarantine",
        "write_done",
        run_date,
        path=config.run_path("quarantine", run_date),
    )


def write_quarantine(
    deliveries: Iterable[DataFrame], config: LakeConfig, run_dates: Iterable[date]
) -> None:
    """Quarantine the run dates' rejected rows in one pass, casting line columns to strings."""

    def get_quarantine_rows(bronze: DataFrame) -> DataFrame:
        present_columns = [name for name in LINE_COLUMNS if name in bronze.columns]
        string_casts = {name: col(name).cast("string") for name in present_columns}
        return cleaning.get_rejected_rows(bronze, config.rules).withColumns(
            string_casts
        )

    rejected_df = cleaning.union_by_name(map(get_quarantine_rows, deliveries))
    layers.overwrite_run_partitions(
        rejected_df, config.layer_path("quarantine"), run_dates
    )


def read_quarantine(spark: SparkSession, config: LakeConfig) -> DataFrame:
    return layers.read_partitions(
        spark, config.layer_path("quarantine"), QUARANTINE_SCHEMA
    )
