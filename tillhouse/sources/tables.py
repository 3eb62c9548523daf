"""Tables stored in a data directory as ``<name>.parquet``, either a single file or a folder."""

from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import ConfigError

MAX_SETTINGS_ROWS = 10_000
MAX_BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the table's existing and new files in size-limited micro-batches."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # The file source rejects a plain path to a single file, but accepts a glob that matches one.
    glob = table_path(data_dir, f"{{{name}}}")
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(glob)


def collect_distinct_periods(df: DataFrame, period: Column | str) -> list:
    """Return sorted distinct periods (e.g. days). Low cardinality makes them safe to collect."""
    return sorted(row[0] for row in df.select(period).distinct().collect())


def run_dates(df: DataFrame) -> list[date]:
    """Return the distinct run dates in ascending order."""
    return collect_distinct_periods(df, "ingest_date")


def latest_run_date(df: DataFrame) -> date | None:
    return df.agg(F.max("ingest_date")).first()[0]


def collect_settings_rows(settings_df: DataFrame) -> list[Row]:
    """Collect a small table of rules or checks to the driver for building column expressions."""
    rows = settings_df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ConfigError(f"a settings table may hold at most {MAX_SETTINGS_ROWS} rows")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    column_values = {
        name: [row[i] for row in rows] for i, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(column_values), schema)
