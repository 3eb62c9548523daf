"""Lake layers stored as Parquet, partitioned by run date. A rerun overwrites its partition."""

from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce
from itertools import starmap

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, regexp_extract
from pyspark.sql.types import DataType, StructField, StructType

from tillhouse.config import LakeConfig, RunDate, parse_run_date, get_run_date_column
from tillhouse.errors import ConfigError
from tillhouse.functions.parsing import to_identifier
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.schema import SILVER_SCHEMA, TEXT_SCHEMA, exactly, normalize_column_names
from tillhouse.sources.folders import list_partition_values, list_subfolders


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the whole folder, ignoring the session's overwrite mode."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def dynamic_overwrite_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_by)


def overwrite_and_count(df: DataFrame, path: str, *partition_by: str) -> int:
    """Overwrite ``path`` with Parquet and return the row count observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    overwrite_writer(observed_df).partitionBy(*partition_by).parquet(path)
    return observation.get["rows"]


def overwrite_run_partitions(
    df: DataFrame, path: str, run_dates: Iterable[date]
) -> None:
    """Overwrite the ``run_dates`` partitions in one job; dates without rows get empty partitions.

    Rebalancing coalesces small partitions and splits large ones into evenly sized files.
    """
    observation = Observation()
    rebalanced_df = df.hint("rebalance", "ingest_date")
    observed_df = rebalanced_df.observe(
        observation, collect_set("ingest_date").alias("dates")
    )
    dynamic_overwrite_writer(observed_df, "ingest_date").parquet(path)
    empty_df = df.drop("ingest_date").limit(0)
    for run_date in set(run_dates).difference(observation.get["dates"]):
        overwrite_writer(empty_df).parquet(f"{path}/ingest_date={run_date.isoformat()}")


def import_layer(df: DataFrame, config: LakeConfig, layer: str) -> list[date]:
    """Load a table with an ``ingest_date`` column into a layer; return the layer's run dates.

    No shuffle is needed: each input task writes one file per run date in its partition.
    """
    dynamic_overwrite_writer(df, "ingest_date").parquet(config.layer_path(layer))
    return list_run_dates(df.sparkSession, config, layer)


def import_delivery(df: DataFrame, config: LakeConfig, delivery_name: str) -> None:
    """Load a table into its own bronze ``delivery`` partitions, preserving its column types."""
    delivery_df = df.withColumn("delivery", lit(delivery_name))
    dynamic_overwrite_writer(delivery_df, "ingest_date", "delivery").parquet(
        config.layer_path("bronze")
    )


def list_run_dates(spark: SparkSession, config: LakeConfig, layer: str) -> list[date]:
    values = list_partition_values(
        spark, config.layer_path(layer), get_run_date_column(layer)
    )
    return [parse_run_date(value) for value in values]


def list_run_dates_between(
    spark: SparkSession,
    config: LakeConfig,
    layer: str,
    start_date: RunDate,
    end_date: RunDate,
) -> list[date]:
    start_date, end_date = parse_run_date(start_date), parse_run_date(end_date)
    if start_date > end_date:
        raise ConfigError(
            f"the first run date {start_date} is after the last, {end_date}"
        )
    return [
        day
        for day in list_run_dates(spark, config, layer)
        if start_date <= day <= end_date
    ]


def list_run_folders(
    spark: SparkSession, config: LakeConfig, layer: str, run_dates: Iterable[date]
) -> list[str]:
    """List each run date's delivery subfolders, or the run date folder itself if it has none."""
    folders = []
    for run_date in run_dates:
        path = config.run_path(layer, run_date)
        folders += [f"{path}/{name}" for name in list_subfolders(spark, path)] or [path]
    return folders


def read_deliveries(
    spark: SparkSession, config: LakeConfig, *run_dates: date
) -> list[DataFrame]:
    """Read bronze for the given run dates, returning one DataFrame per distinct schema."""
    delivery_folders = list_run_folders(spark, config, "bronze", run_dates)
    folders_by_schema = group_folders_by_schema(
        spark, config, delivery_folders, TEXT_SCHEMA
    )
    run_date = (
        lit(*run_dates)
        if len(run_dates) == 1
        else partition_date_from_path("ingest_date")
    )
    dfs = (
        spark.read.schema(schema).parquet(*folders)
        for schema, folders in folders_by_schema.items()
    )
    return [
        normalize_column_names(df.withColumn("ingest_date", run_date)) for df in dfs
    ]


def read_silver_run(
    spark: SparkSession, config: LakeConfig, run_date: date
) -> DataFrame:
    """Read one silver partition. A missing folder raises an error; an empty one yields no rows."""
    df = _scan(spark, config.run_path("silver", run_date), SILVER_SCHEMA)
    return normalize_column_names(df).withColumn("ingest_date", lit(run_date))


def read_silver_runs(
    spark: SparkSession, config: LakeConfig, run_dates: Iterable[date]
) -> list[tuple[list[date], DataFrame]]:
    """Read silver partitions, returning one ``(run_dates, df)`` pair per distinct schema."""
    folders = {config.run_path("silver", run_date): run_date for run_date in run_dates}
    scans = []
    for stored_schema, paths in group_folders_by_schema(
        spark, config, folders, SILVER_SCHEMA
    ).items():
        schema = StructType(
            [field for field in stored_schema if field.name != "ingest_date"]
        )
        schema.add("ingest_date", "date")
        df = read_folders(spark, config.layer_path("silver"), paths, schema)
        scans.append(([folders[path] for path in paths], normalize_column_names(df)))
    return scans


def read_partitions(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read all partitions under ``path``, with columns in ``schema`` order."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    folders = [path] if list_subfolders(spark, path) else []
    return read_folders(spark, path, folders, schema).select(
        [exactly(n) for n in schema.names]
    )


def read_folders(
    spark: SparkSession, root: str, folders: list[str], schema: StructType
) -> DataFrame:
    """Read the given partition folders under ``root``; an empty list yields an empty DataFrame."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders)


def read_drifting(
    spark: SparkSession, root: str, folders: list[str], schema: StructType
) -> DataFrame:
    """Read like ``read_folders``, handling schema drift in the type of ``customer_id``."""
    target_type = schema["customer_id"].dataType
    folders_by_type = {}
    for folder in folders:
        stored_schema = _scan(
            spark, folder, f"customer_id {target_type.simpleString()}"
        ).schema
        folders_by_type.setdefault(stored_schema["customer_id"].dataType, []).append(
            folder
        )

    def read_and_cast(source_type: DataType, paths: list[str]) -> DataFrame:
        fields = [
            StructField(f.name, source_type) if f.name == "customer_id" else f
            for f in schema
        ]
        df = read_folders(spark, root, paths, StructType(fields))
        customer_id = to_identifier(col("customer_id"), source_type).try_cast(
            target_type
        )
        return (
            df
            if source_type == target_type
            else df.withColumn("customer_id", customer_id)
        )

    return reduce(
        DataFrame.unionByName,
        starmap(read_and_cast, (folders_by_type or {target_type: []}).items()),
    )


def partition_date_from_path(column: str) -> Column:
    """Parse the ``column=<date>`` value from a row's file path, for scans that cannot infer it."""
    return regexp_extract("_metadata.file_path", f".*/{column}=([^/]+)/", 1).try_cast(
        "date"
    )


def group_folders_by_schema(
    spark: SparkSession,
    config: LakeConfig,
    folders: Collection[str],
    fallback_schema: str,
) -> dict[StructType, list[str]]:
    """Group folders by schema, using ``fallback_schema`` for those without data files."""
    schemas = run_in_parallel(
        spark,
        lambda path: _scan(spark, path, fallback_schema).schema,
        folders,
        config.parallel_runs,
    )
    folders_by_schema: dict[StructType, list[str]] = {}
    for folder, schema in zip(folders, schemas, strict=True):
        folders_by_schema.setdefault(schema, []).append(folder)
    return folders_by_schema


def _scan(spark: SparkSession, path: str, fallback_schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(fallback_schema).parquet(path)
