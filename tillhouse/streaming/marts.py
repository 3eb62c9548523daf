"""Marts updated incrementally from a silver stream. Each micro-batch upserts only changed rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.dates import sale_day
from tillhouse.functions.money import line_value, round_to_cents
from tillhouse.operators.marts import has_non_negative_value, rfm_columns
from tillhouse.operators.sales import sales
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.streaming.live_table import LiveTable


def live_daily_revenue(silver: DataFrame, folder: str) -> LiveTable:
    """Maintain daily revenue and exact order and customer counts, including late-arriving rows."""
    spark = silver.sparkSession
    lines = silver.filter(has_non_negative_value()).withColumn("date", sale_day())
    new_ids = _deduplicate_ids(lines, "date", "invoice_no", "customer_id")
    daily_totals = (
        lines.select("date", line_value().alias("value"))
        .unionByName(new_ids, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            round_to_cents(F.sum("value")).alias("revenue"),
            count("invoice_no").alias("orders"),
            count("customer_id").alias("customers"),
        )
    )
    mart = KeyedTable(spark, f"{folder}/daily_revenue", daily_totals.schema, ["date"])
    writer = daily_totals.writeStream.outputMode("update").foreachBatch(mart.upsert)
    return LiveTable(spark, folder, writer, mart.read)


def live_customer_rfm(silver: DataFrame, folder: str) -> LiveTable:
    """Maintain recency, frequency and monetary value per customer, as of the latest run date.

    A new run date changes every customer's recency, so it is computed on read rather than stored.
    """
    spark = silver.sparkSession
    sales_df = sales(silver)
    invoices = _deduplicate_ids(sales_df, "customer_id", "invoice_no")
    totals = (
        sales_df.select(
            "customer_id", "ingest_date", "invoice_date", line_value().alias("value")
        )
        .unionByName(invoices, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max("ingest_date").alias("last_run_date"),
            F.max(sale_day()).alias("last_order_date"),
            count("invoice_no").alias("frequency_orders"),
            F.sum("value").alias("monetary_value"),
        )
    )
    mart = KeyedTable(spark, f"{folder}/customer_rfm", totals.schema, ["customer_id"])

    def read_rfm() -> DataFrame:
        totals_df = mart.read()
        return totals_df.select(
            rfm_columns(totals_df.select(F.max("last_run_date")).scalar())
        )

    writer = totals.writeStream.outputMode("update").foreachBatch(mart.upsert)
    return LiveTable(spark, folder, writer, read_rfm)


def live_trending_products(
    silver: DataFrame, folder: str, days: int = 7, top: int = 5
) -> LiveTable:
    """Maintain the ``top`` products by units sold in each sliding window of ``days`` days.

    A window starts on every date. Unit totals only increase, so each batch ranks just the previous
    top products and the products it updated, without reading the rest of the state.
    """
    spark = silver.sparkSession
    units = _sliding_units(sales(silver), days)
    schema = StructType.fromDDL(
        "period_start date, position int, stock_code string, units bigint"
    )
    mart = KeyedTable(spark, f"{folder}/trending", schema, ["period_start", "position"])

    def get_top_products(products: DataFrame) -> DataFrame:
        """Keep the top products per period. Spark also applies the limit before the shuffle."""
        rank_window = Window.partitionBy("period_start").orderBy(
            desc("units"), "stock_code"
        )
        ranked = products.withColumn("position", row_number().over(rank_window))
        return ranked.filter(col("position") <= top)

    def update_rankings(batch_df: DataFrame, batch_id: int) -> None:
        candidates = mart.read(before=batch_id).unionByName(get_top_products(batch_df))
        latest = candidates.groupBy("period_start", "stock_code").agg(
            F.max("units").alias("units")
        )
        mart.upsert(get_top_products(latest), batch_id)

    writer = units.writeStream.outputMode("update").foreachBatch(update_rankings)
    return LiveTable(spark, folder, writer, mart.read)


def _sliding_units(sales_df: DataFrame, days: int) -> DataFrame:
    """Sum each product's ``units`` over the ``days`` days from each ``period_start``.

    One state row holds the sums of ``days`` consecutive periods, so a sale updates two rows
    instead of the ``days`` rows a built-in sliding window would update.
    """
    day = col("day")
    first_start = col("first_start")
    bucket_start = date_sub(day, pmod(unix_date(day), lit(days)))
    offset = datediff(day, first_start)
    sums = [
        F.sum(when(offset.between(n, n + days - 1), col("quantity")))
        for n in range(days)
    ]
    return (
        sales_df.withColumn("day", sale_day())
        .withColumn(
            "first_start", explode(array(bucket_start, date_sub(bucket_start, days)))
        )
        .groupBy("first_start", "stock_code")
        .agg(array(*sums).alias("sums"))
        .select(
            "first_start", "stock_code", posexplode("sums").alias("offset", "units")
        )
        .filter(isnotnull("units"))
        .select(
            date_add(first_start, "offset").alias("period_start"), "stock_code", "units"
        )
    )


def _deduplicate_ids(lines: DataFrame, key: str, *id_cols: str) -> DataFrame:
    """Emit each ID once per ``key``, in the batch where it first appears, so counts are additive.

    Each row populates one of ``id_cols`` and leaves the others null. Streaming ``dropDuplicates``
    shuffles every row, so each Arrow batch is deduplicated first. This limits skew from a
    high-volume customer or invoice.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            deduped = [
                table.group_by([key, c], use_threads=False).aggregate([])
                for c in id_cols
            ]
            combined = pa.concat_tables(deduped, promote_options="default")
            yield from combined.cast(batch.schema).to_batches()

    ids_df = lines.select(key, *id_cols)
    return ids_df.mapInArrow(deduplicate_batches, ids_df.schema).dropDuplicates()
