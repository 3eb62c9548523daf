"""Bronze job: ingest a run date's CSV files into Parquet without cleaning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, lag, lit

from tillhouse.config import LakeConfig, RunDate, parse_run_date
from tillhouse.operators.inference import infer_types, apply_types
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.plans.events import log_event
from tillhouse.schema import exactly
from tillhouse.sources.csv_files import read_delivery
from tillhouse.sources.layers import overwrite_and_count, list_run_dates
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import create_local_dataframe


def run_bronze(
    spark: SparkSession, config: LakeConfig, run_date: RunDate | None = None
) -> int:
    """Overwrite the run date's bronze partition and return its row count.

    The CSV files are parsed once. For type inference, the raw strings are materialized and only
    the columns being inferred are reread.
    """
    run_date = parse_run_date(run_date)
    raw_df = read_delivery(spark, config, run_date)
    if config.inferred_columns:
        raw_df = materialize(raw_df, "delivered")
    typed_df = apply_types(raw_df, infer_types(raw_df, config.inferred_columns))
    path = config.run_path("bronze", run_date)
    row_count = overwrite_and_count(
        typed_df.withColumnsRenamed(config.stored_names), path
    )
    log_event("bronze", "write_done", run_date, path=path, rows=row_count)
    return row_count


def profile_bronze_schema(spark: SparkSession, config: LakeConfig) -> DataFrame:
    """Report each bronze column's type, non-null count and type drift per run date.

    Partitions with different types cannot share a scan, so each is profiled in a separate job.
    """

    def profile_partition(run_date: date) -> list[tuple]:
        bronze_df = spark.read.parquet(config.run_path("bronze", run_date))
        count_exprs = [count(exactly(name)) for name in bronze_df.columns]
        row_count, *non_null_counts = bronze_df.agg(count("*"), *count_exprs).first()
        return [
            (run_date, name, dtype.removesuffix("_ntz"), row_count, non_null)
            for (name, dtype), non_null in zip(
                bronze_df.dtypes, non_null_counts, strict=True
            )
        ]

    run_dates = list_run_dates(spark, config, "bronze")
    profiles = run_in_parallel(
        spark, profile_partition, run_dates, config.parallel_runs
    )
    profile_df = create_local_dataframe(
        spark,
        [column_stats for profile in profiles for column_stats in profile],
        "ingest_date date, col_name string, stored_type string, row_count bigint, non_null bigint",
    )
    previous_type = lag("stored_type").over(
        Window.partitionBy("col_name").orderBy("ingest_date")
    )
    has_drifted = coalesce(previous_type != col("stored_type"), lit(False))
    return profile_df.filter(col("row_count") > 0).withColumn("drifted", has_drifted)
