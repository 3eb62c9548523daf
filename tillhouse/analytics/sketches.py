"""Approximate aggregations that use mergeable, bounded-size sketches to avoid a full shuffle.

Distinct counts use theta sketches, which retain the smallest hashes seen. They are exact until
they reach capacity, and their estimates are unaffected by duplicates, row order or partitioning.
"""

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    isnotnull,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from tillhouse.functions.dates import sale_day, sale_month
from tillhouse.functions.money import revenue
from tillhouse.operators.sales import filter_customer_sales, sales
from tillhouse.sources.layers import read_partitions, overwrite_run_partitions

# A sketch of 2**bits hashes has a relative standard error of 2**(-bits / 2).
COUNTRY_SKETCH_BITS = 14
REACH_SKETCH_BITS = 13

REACH_SCHEMA = "stock_code string, quarter_start date, buyers binary, ingest_date date"


def country_estimates(silver: DataFrame) -> DataFrame:
    """Compute exact all-time revenue and approximate order and customer counts per country."""

    def estimate_distinct_count(col_name: str) -> Column:
        return theta_sketch_estimate(_sketch_agg(col_name, COUNTRY_SKETCH_BITS))

    return (
        sales(silver)
        .groupBy("country")
        .agg(
            revenue().alias("revenue"),
            estimate_distinct_count("invoice_no").alias("orders"),
            estimate_distinct_count("customer_id").alias("customers"),
        )
    )


def write_reach_sketches(
    silver: DataFrame, path: str, run_dates: Iterable[date]
) -> None:
    """Write customer sketches per product and quarter, overwriting the ``run_dates`` partitions."""
    run_dates = list(run_dates)
    sketches_df = (
        filter_customer_sales(silver)
        .filter(col("ingest_date").isin(run_dates))
        .groupBy(
            "stock_code",
            trunc(sale_day(), "quarter").alias("quarter_start"),
            "ingest_date",
        )
        .agg(_sketch_agg("customer_id", REACH_SKETCH_BITS).alias("buyers"))
    )
    overwrite_run_partitions(sketches_df, path, run_dates)


def estimate_customer_reach(spark: SparkSession, path: str) -> DataFrame:
    """Estimate each product's distinct customers per quarter and overall from stored sketches."""
    merged_sketch = theta_union_agg("buyers", REACH_SKETCH_BITS)
    grouping_sets = [["stock_code", "quarter_start"], ["stock_code"]]
    return (
        read_partitions(spark, path, REACH_SCHEMA)
        .groupingSets(grouping_sets, "stock_code", "quarter_start")
        .agg(theta_sketch_estimate(merged_sketch).alias("customers"))
    )


def order_value_quantiles(silver: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value, per country and overall."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "value", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        sales(silver)
        .groupBy("country", "invoice_no")
        .agg(revenue().alias("value"))
        .rollup("country")
        .agg(
            count("*").alias("orders"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def frequent_products(
    silver: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find all products with at least ``share`` of a month's sale lines (heavy hitters).

    Counts are off by at most ``error`` of the month's lines, so products just below the threshold
    may be included. Only one frequent-items sketch per month and task is shuffled, regardless of
    product cardinality.
    """
    min_share = share - error
    top_k = math.ceil(1 / (min_share - error))
    # The sketch's error is at most 3.5 / max_items_tracked of the total item count.
    max_items_tracked = max(top_k, math.ceil(3.5 / error))
    return (
        sales(silver)
        .groupBy(sale_month().alias("sale_month"))
        .agg(
            count("*").alias("month_lines"),
            expr(f"approx_top_k(stock_code, {top_k}, {max_items_tracked})").alias(
                "leaders"
            ),
        )
        .select(
            "sale_month", inline("leaders").alias("stock_code", "lines"), "month_lines"
        )
        .filter(col("lines") >= min_share * col("month_lines"))
    )


def _sketch_agg(col_name: str, bits: int) -> Column:
    """Build a theta sketch of non-null values, hashed first so empty strings are not skipped."""
    return theta_sketch_agg(when(isnotnull(col_name), xxhash64(col_name)), bits)
