"""Selling price analytics. Zero-price lines carry no pricing information and are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, ln, struct, try_divide, when

from tillhouse.functions.dates import sale_day, sale_month
from tillhouse.functions.money import round_to_cents
from tillhouse.operators.joins import Lookup
from tillhouse.operators.periods import collapse_consecutive_days
from tillhouse.operators.running import compute_lower_medians
from tillhouse.operators.sales import sales
from tillhouse.sources.scratch import materialize


def price_periods(silver: DataFrame) -> DataFrame:
    """Return contiguous periods in which each product's most frequent daily price is unchanged."""
    daily_prices_df = (
        _filter_paid_sales(silver)
        .groupBy("stock_code", sale_day().alias("day"), "unit_price")
        .agg(count("*").alias("lines"))
        .groupBy("stock_code", "day")
        .agg(F.max(struct("lines", "unit_price"))["unit_price"].alias("unit_price"))
    )
    return collapse_consecutive_days(daily_prices_df, "stock_code", "unit_price")


def compute_median_prices(lines_df: DataFrame, min_sales: int = 1) -> Lookup:
    """Return the exact ``median`` price of each product with at least ``min_sales`` paid sales."""
    by_product_price = _filter_paid_sales(lines_df).groupBy("stock_code", "unit_price")
    return _medians_from_histogram(
        by_product_price.agg(count("*").alias("lines")), min_sales
    )


def price_outliers(
    silver: DataFrame, factor: float = 8.0, min_sales: int = 20
) -> DataFrame:
    """Find sales priced more than ``factor`` times above or below their product's median price."""
    paid_df = _filter_paid_sales(silver)
    price = col("unit_price")
    median = col("median")
    median_lookup = compute_median_prices(silver, min_sales)
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    sale_columns = [
        "invoice_no",
        "stock_code",
        "invoice_date",
        "quantity",
        "unit_price",
    ]
    return (
        median_lookup.join(paid_df.select(sale_columns))
        .select(
            *sale_columns, median.alias("usual_price"), direction.alias("direction")
        )
        .filter(isnotnull("direction"))
    )


def discount_costs(silver: DataFrame) -> DataFrame:
    """Compute the revenue lost to sales below list price, per product and month.

    The list price is the month's most frequent price, with ties going to the highest. Prices
    below half the list price are treated as data entry errors rather than discounts.
    """
    price = col("unit_price")
    list_price = col("list_price")
    units = col("units")
    group_keys = ("stock_code", "sale_month")
    histogram_df = materialize(
        _filter_paid_sales(silver)
        .groupBy("stock_code", sale_month().alias("sale_month"), "unit_price")
        .agg(count("*").alias("lines"), F.sum("quantity").alias("units")),
        "monthly-prices",
    )
    modal_price = F.max(struct("lines", "unit_price"))["unit_price"].alias("list_price")
    discounted_units = when(
        (price < list_price) & (price >= list_price / 2), units
    ).otherwise(0)
    return (
        Lookup(histogram_df.groupBy(*group_keys).agg(modal_price), *group_keys)
        .join(histogram_df)
        .groupBy(*group_keys, "list_price")
        .agg(
            F.sum(units).alias("units"),
            F.sum(discounted_units).alias("discounted_units"),
            round_to_cents(F.sum(discounted_units * (list_price - price))).alias(
                "given_away"
            ),
        )
    )


def elasticities(
    silver: DataFrame, min_sales: int = 30, min_prices: int = 3
) -> DataFrame:
    """Estimate price elasticity per product by OLS regression of ln(quantity) on ln(price).

    Only sales between half and twice the median price are used, to exclude data entry errors.
    The fit needs only the line count and sum of ln(quantity) per price, so sales are scanned once.
    """
    histogram_df = materialize(
        _filter_paid_sales(silver)
        .groupBy("stock_code", "unit_price")
        .agg(count("*").alias("lines"), F.sum(ln("quantity")).alias("sum_y")),
        "price-histogram",
    )
    price = col("unit_price")
    median = col("median")
    line_count = col("lines")
    # Center on the median to keep x near 0 and avoid precision loss in the variance.
    x = ln(price / median)

    def mean(subtotal: Column) -> Column:
        return F.sum(subtotal) / F.sum(line_count)

    mean_x = mean(line_count * x)
    mean_y = mean(col("sum_y"))
    covariance = mean(x * col("sum_y")) - mean_x * mean_y
    slope = try_divide(covariance, mean(line_count * x * x) - mean_x**2)
    intercept = mean_y - slope * (mean_x + ln(median))
    return (
        _medians_from_histogram(histogram_df, min_sales)
        .join(histogram_df)
        .filter(price.between(median / 2, median * 2))
        .groupBy("stock_code", "median")
        .agg(
            count("*").alias("prices"),
            F.sum(line_count).alias("observations"),
            _snap_to_zero(slope).alias("elasticity"),
            _snap_to_zero(intercept).alias("intercept"),
        )
        .filter((col("observations") >= min_sales) & (col("prices") >= min_prices))
        .drop("median", "prices")
    )


def _filter_paid_sales(silver: DataFrame) -> DataFrame:
    return sales(silver).filter(col("unit_price") > 0)


def _medians_from_histogram(histogram_df: DataFrame, min_sales: int) -> Lookup:
    medians_df = compute_lower_medians(
        histogram_df, ["stock_code"], "unit_price", "lines"
    )
    eligible_df = medians_df.filter(col("observations") >= min_sales)
    return Lookup(eligible_df.select("stock_code", "median"), "stock_code")


def _snap_to_zero(estimate: Column) -> Column:
    return when(F.abs(estimate) < 1e-6, 0.0).otherwise(estimate)
