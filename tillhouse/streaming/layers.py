"""Streaming jobs for bronze, silver and data quality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline

from tillhouse.config import BUNDLED_SUITES, CleaningRules
from tillhouse.functions.csv_text import is_blank, split_fields
from tillhouse.functions.dates import day_key, month_key, matches_day_keys
from tillhouse.operators import cleaning
from tillhouse.operators.checks import Suite, evaluate_suites, load_suite
from tillhouse.operators.joins import anti_join
from tillhouse.sources.batch_table import BatchTable
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.layers import read_partitions
from tillhouse.sources.tables import collect_distinct_periods
from tillhouse.streaming.live_table import LiveTable


def live_bronze(csv_lines: DataFrame, folder: str) -> LiveTable:
    """Parse incoming CSV lines and append them by run date, with file name and line number.

    The job is stateless; the file sink's metadata log guarantees exactly-once appends.
    """
    spark = csv_lines.sparkSession
    line = col("line_text")
    data_lines = csv_lines.filter((col("line_no") != 1) & ~is_blank(line))
    fields = inline(array(split_fields(line)))
    parsed_df = data_lines.select("file_name", "line_no", fields, "ingest_date")
    path = f"{folder}/bronze"
    writer = (
        parsed_df.writeStream.format("parquet")
        .partitionBy("ingest_date")
        .option("path", path)
    )
    return LiveTable(
        spark, folder, writer, lambda: read_partitions(spark, path, parsed_df.schema)
    )


def live_silver(
    bronze: DataFrame, folder: str, rules: CleaningRules = CleaningRules()
) -> LiveTable:
    """Clean and append incoming bronze rows, dropping duplicates however late they arrive.

    Each batch is deduplicated against the stored table. Keeping every key in the state store
    would store silver twice, and would shuffle all duplicates of a line to a single task.
    """
    spark = bronze.sparkSession
    keys = rules.dedup_keys
    valid_df = cleaning.get_valid_rows(bronze, rules).withColumn(
        "sale_month", month_key()
    )
    silver = BatchTable(
        spark, f"{folder}/silver", valid_df.schema, partition_by=["sale_month"]
    )

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = cleaning.deduplicate(batch_df, keys)
        if not (keys and batch_id):
            silver.append(deduped_df, batch_id)
            return
        existing_df = silver.read(before=batch_id)
        try:
            if "invoice_date" in keys:
                existing_df = existing_df.filter(
                    matches_day_keys(
                        collect_distinct_periods(deduped_df.persist(), day_key())
                    )
                )
            silver.append(anti_join(deduped_df, existing_df, keys), batch_id)
        finally:
            deduped_df.unpersist()

    writer = valid_df.writeStream.foreachBatch(append_new_rows)
    return LiveTable(spark, folder, writer, lambda: silver.read().drop("sale_month"))


def live_violations(
    bronze: DataFrame, folder: str, suite: Suite | None = None
) -> LiveTable:
    """Count suite violations in incoming rows per run date, before cleaning drops any rows."""
    suite = suite or load_suite(BUNDLED_SUITES / "silver.json")
    spark = bronze.sparkSession
    typed_df = cleaning.standardize(bronze)
    suite.require_usable(typed_df.schema)
    check_no = col("check_no").cast("int")
    counts = evaluate_suites(typed_df, [suite]).select(
        "ingest_date", check_no, "col_name", "row_count", "violations", "success"
    )
    table = KeyedTable(
        spark, f"{folder}/violations", counts.schema, ["ingest_date", "check_no"]
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(table.upsert)
    return LiveTable(spark, folder, writer, table.read)
