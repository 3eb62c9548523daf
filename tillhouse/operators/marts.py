"""The four gold marts, each computed for every run date ``ds`` in the silver input.

Null keys form their own group and spelling variants are not normalized. ``total_price`` is
unreliable, so line value is always quantity times unit price. Distinct counts shuffle on both
the grouping key and the counted value, which avoids skew from a dominant country or customer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType

from tillhouse.config import RunDate, parse_run_date
from tillhouse.functions.dates import sale_day, sale_month
from tillhouse.functions.money import line_value, round_to_cents
from tillhouse.schema import normalize_column_names

LINES_PER_SET = 100_000

DIMENSIONS = {
    "ds": lambda: col("ingest_date"),
    "date": sale_day,
    "sale_month": sale_month,
    "country": lambda: col("country"),
}


def has_non_negative_value() -> Column:
    """Match lines with a non-negative value. Null fails; NaN passes and propagates to sums."""
    return line_value() >= 0


def aggregate_orders(silver_df: DataFrame, *dimensions: str) -> DataFrame:
    """Sum line ``value`` by invoice, customer and the selected ``DIMENSIONS``.

    Pre-aggregating lets distinct order and customer counts run on orders instead of lines. Lines
    with a negative or null value are grouped separately by the ``earn`` flag.
    """
    dimension_cols = [DIMENSIONS[name]().alias(name) for name in dimensions]
    grouped = silver_df.groupBy(
        *dimension_cols,
        "invoice_no",
        "customer_id",
        has_non_negative_value().alias("earn"),
    )
    return grouped.agg(
        F.sum(line_value()).alias("value"), count("*").alias("line_count")
    )


def sales_measures() -> list[Column]:
    """Return the revenue, order and customer aggregates for ``aggregate_orders`` output."""
    return [
        round_to_cents(F.sum("value")).alias("revenue"),
        count_distinct("invoice_no").alias("orders"),
        count_distinct("customer_id").alias("customers"),
    ]


def daily_revenue(orders_df: DataFrame) -> DataFrame:
    """Aggregate order totals into revenue, orders and customers per ``ds`` and ``date``."""
    return orders_df.filter("earn").groupBy("ds", "date").agg(*sales_measures())


def country_performance(orders_df: DataFrame) -> DataFrame:
    """Aggregate order totals into revenue, orders and customers per ``ds`` and ``country``."""
    return orders_df.filter("earn").groupBy("ds", "country").agg(*sales_measures())


def top_products(silver_df: DataFrame) -> DataFrame:
    """Compute revenue, units sold and distinct customers per stock code and description.

    Customers are collected into sets to avoid shuffling the description once per customer. Stock
    codes with more than ``LINES_PER_SET`` lines are salted by customer hash, which caps each set
    at roughly that size.
    """
    stock_code_hash = xxhash64("stock_code")
    hot_keys_df = (
        silver_df.groupBy(stock_code_hash.alias("bestseller"))
        .agg(ceil(count("*") / LINES_PER_SET).alias("sets"))
        .filter(col("sets") > 1)
    )
    lines_df = silver_df.filter(has_non_negative_value()).select(
        col("ingest_date").alias("ds"),
        "stock_code",
        "description",
        _normalize_set_element(silver_df, "customer_id"),
        "quantity",
        line_value().alias("value"),
    )
    salt = pmod(xxhash64("customer_id"), coalesce("sets", lit(1)))
    return (
        lines_df.join(
            broadcast(hot_keys_df), stock_code_hash == col("bestseller"), "left"
        )
        .groupBy("stock_code", "ds", "description", salt)
        .agg(
            F.sum("value").alias("value"),
            F.sum("quantity").alias("qty"),
            size(collect_set("customer_id")).alias("customers"),
        )
        .groupBy("ds", "stock_code", "description")
        .agg(
            round_to_cents(F.sum("value")).alias("revenue"),
            F.sum("qty").alias("qty"),
            F.sum("customers").alias("customers"),
        )
    )


def _normalize_set_element(df: DataFrame, col_name: str) -> Column:
    """Cast float IDs to strings, normalizing -0.0, as ``collect_set`` does not deduplicate NaN."""
    if isinstance(df.schema[col_name].dataType, DoubleType | FloatType):
        return (col(col_name) + 0.0).cast("string").alias(col_name)
    return col(col_name)


def customer_rfm(orders_df: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer.

    Expects order totals by ``ds`` and ``date``, and uses the run date as the snapshot date.
    Nothing is filtered or rounded, and all guests (null customer ID) share one row.
    """
    totals_df = orders_df.groupBy("ds", "customer_id").agg(
        F.max("date").alias("last_order_date"),
        count_distinct("invoice_no").alias("frequency_orders"),
        F.sum("value").alias("monetary_value"),
    )
    return totals_df.select("ds", *rfm_columns(col("ds")))


def compute_rfm_snapshot(lines_df: DataFrame, snapshot_date: RunDate) -> DataFrame:
    """Compute the customer RFM mart relative to ``snapshot_date``, without filtering by date.

    Requires only the invoice, customer, timestamp, quantity and unit price columns, under either
    their lake or CSV header names. Customer IDs keep their type.
    """
    dated_df = normalize_column_names(lines_df).withColumn(
        "ingest_date", lit(parse_run_date(snapshot_date))
    )
    return customer_rfm(aggregate_orders(dated_df, "ds", "date")).drop("ds")


def rfm_columns(snapshot_date: Column) -> list[Column | str]:
    """Return the RFM mart columns to select from customer totals for the given snapshot date."""
    return [
        "customer_id",
        snapshot_date.alias("snapshot_date"),
        "last_order_date",
        datediff(snapshot_date, "last_order_date").alias("recency_days"),
        "frequency_orders",
        "monetary_value",
    ]
