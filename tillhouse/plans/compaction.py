"""Compact silver into sale month partitions so date range queries read a few well-sized files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, pmod, unix_date, xxhash64

from tillhouse.config import LakeConfig
from tillhouse.errors import ConfigError
from tillhouse.functions.dates import sale_month
from tillhouse.operators.cleaning import union_with_common_types
from tillhouse.schema import exactly
from tillhouse.sources.folders import list_entries, paths_overlap
from tillhouse.sources.layers import (
    read_partitions,
    read_silver_runs,
    overwrite_writer,
    list_run_dates,
)
from tillhouse.sources.tables import create_local_dataframe

MAX_ROWS_PER_FILE = 2_000_000

# Rows are assigned to a month's files by hash, so leave headroom for uneven distribution.
_TARGET_FILL_RATIO = 0.9


def compact_silver(
    spark: SparkSession,
    config: LakeConfig,
    target: str,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Write a copy of silver partitioned by month, casting all run dates to a common schema."""
    source = config.layer_path("silver")
    runs = read_silver_runs(spark, config, list_run_dates(spark, config, "silver"))
    if not runs:
        raise ConfigError(f"{source} holds no run date")
    lines_df = union_with_common_types(
        [_with_source_position(run_df) for _, run_df in runs]
    )
    return _rewrite(lines_df, source, target, max_rows_per_file)


def compact_by_month(
    spark: SparkSession,
    source: str,
    target: str,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Rewrite the Parquet under ``source`` into ``sale_month`` partitions and return the result."""
    return _rewrite(
        _with_source_position(spark.read.parquet(source)),
        source,
        target,
        max_rows_per_file,
    )


def _with_source_position(df: DataFrame) -> DataFrame:
    """Add a hash of file path and row index that is stable on retry and differs for duplicates."""
    return df.withColumn(
        "_position", xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def _rewrite(
    lines_df: DataFrame, source: str, target: str, max_rows_per_file: int
) -> DataFrame:
    """Write monthly partitions with one task per file, each sorted by invoice timestamp."""
    spark = lines_df.sparkSession
    if max_rows_per_file < 1:
        raise ConfigError("max_rows_per_file must be at least 1")
    if paths_overlap(spark, source, target):
        raise ConfigError(
            f"cannot compact {source} into {target}: one lies within the other"
        )
    if not all(name.startswith("sale_month=") for name in list_entries(spark, target)):
        raise ConfigError(
            f"{target} holds something other than an earlier copy by month"
        )

    lines_df = lines_df.withColumn("sale_month", sale_month())
    month_key = unix_date("sale_month")
    schema = lines_df.drop("_position").schema
    file_plan, total_files = [], 0
    for month, row_count in lines_df.groupBy(month_key).count().collect():
        fits_single_file = row_count <= max_rows_per_file
        file_count = (
            1
            if fits_single_file
            else math.ceil(row_count / (max_rows_per_file * _TARGET_FILL_RATIO))
        )
        file_plan.append((month, total_files, file_count))
        total_files += file_count

    file_plan_df = broadcast(
        create_local_dataframe(
            spark, file_plan, "_month int, _first_file int, _files int"
        )
    )
    partition_id = (col("_first_file") + pmod("_position", "_files")).cast("int")
    repartitioned_df = (
        lines_df.join(file_plan_df, month_key.eqNullSafe(col("_month")))
        .repartitionById(max(total_files, 1), partition_id)
        .select([exactly(name) for name in schema.names])
        .sortWithinPartitions("sale_month", "invoice_date")
    )
    writer = overwrite_writer(repartitioned_df).option(
        "maxRecordsPerFile", max_rows_per_file
    )
    writer.parquet(target, partitionBy="sale_month")
    return read_partitions(spark, target, schema)
