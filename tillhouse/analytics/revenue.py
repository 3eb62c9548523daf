"""Revenue time series. Window functions run on daily or monthly aggregates, never on sale lines."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    grouping_id,
    hour,
    lag,
    lead,
    lit,
    sequence,
    size,
    sqrt,
    trunc,
    try_divide,
    weekday,
    when,
)

from tillhouse.functions.dates import sale_day, sale_month
from tillhouse.functions.money import line_value, revenue, round_to_cents
from tillhouse.functions.ordering import most_frequent
from tillhouse.operators.sales import sales


def monthly_report(silver: DataFrame) -> DataFrame:
    """Report revenue, orders and customers by month and country, with totals and monthly growth."""
    levels = lit(["month_country", "month", "country", "all"])
    level = levels[grouping_id().cast("int")].alias("level")

    def build_cube(distinct_col: str, output_col: str) -> DataFrame:
        """Build a cube with one distinct count, as a second would triple the expanded rows."""
        return (
            sales(silver)
            .groupBy(sale_month().alias("sale_month"), "country", distinct_col)
            .agg(F.sum(line_value()).alias("value"))
            .cube("sale_month", "country")
            .agg(
                level,
                F.sum("value").alias("value"),
                count_distinct(distinct_col).alias(output_col),
            )
        )

    report_df = (
        build_cube("customer_id", "customers")
        .unionByName(
            build_cube("invoice_no", "orders").drop("value"), allowMissingColumns=True
        )
        .groupBy("level", "sale_month", "country")
        .agg(
            round_to_cents(F.sum("value")).alias("revenue"),
            *(F.sum(name).alias(name) for name in ("orders", "customers")),
        )
    )
    month_window = Window.partitionBy("level", "country").orderBy("sale_month")
    is_consecutive_month = lag("sale_month").over(month_window) == add_months(
        "sale_month", -1
    )
    growth = when(
        is_consecutive_month, try_divide("revenue", lag("revenue").over(month_window))
    )
    measures = ["revenue", "orders", "customers", growth.alias("growth_factor")]
    return report_df.select("level", "sale_month", "country", *measures)


def monthly_bridge(silver: DataFrame) -> DataFrame:
    """Decompose month-over-month revenue change into volume, price, added and dropped products.

    For a product sold in both months, the volume effect is the change in units at the previous
    average price, and the price effect is the remainder. The four effects sum to the total change.
    """
    month = col("sale_month")
    is_current_month = col("months_on") == 0
    units, value = col("units"), col("value")
    units_before = col("units_before")
    value_before = col("value_before")
    month_over_month_df = (
        sales(silver)
        .groupBy("stock_code", sale_month().alias("sale_month"))
        .agg(F.sum("quantity").alias("units"), F.sum(line_value()).alias("value"))
        .withColumn("months_on", explode(lit([0, 1])))
        .groupBy("stock_code", add_months(month, "months_on").alias("sale_month"))
        .agg(
            F.sum(when(is_current_month, units)).alias("units"),
            F.sum(when(is_current_month, value)).alias("value"),
            F.sum(when(~is_current_month, units)).alias("units_before"),
            F.sum(when(~is_current_month, value)).alias("value_before"),
        )
    )
    value_at_previous_price = value_before * (units / units_before)
    measures = {
        "previous_revenue": value_before,
        "volume_effect": value_at_previous_price - value_before,
        "price_effect": value - value_at_previous_price,
        "added_products": when(units_before.isNull(), value),
        "dropped_products": when(units.isNull(), -value_before),
        "revenue": value,
    }
    return (
        month_over_month_df.groupBy(month)
        .agg(
            *(
                round_to_cents(F.sum(amount)).alias(name)
                for name, amount in measures.items()
            )
        )
        .dropna(subset=["previous_revenue", "revenue"])
        .fillna(0.0)
    )


def weekly_rhythm(silver: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by weekday and hour, with peak dates, for staff planning.

    Each order is attributed to the hour of its earliest line. ``weekday`` starts at 1 for Monday.
    """
    ordered_at = col("ordered_at")
    orders = col("orders")
    return (
        sales(silver)
        .groupBy("invoice_no")
        .agg(
            F.min("invoice_date").alias("ordered_at"),
            F.sum(line_value()).alias("value"),
        )
        .groupBy(ordered_at.cast("date").alias("day"), hour(ordered_at).alias("hour"))
        .agg(count("*").alias("orders"), F.sum("value").alias("value"))
        .groupBy((weekday("day") + 1).alias("weekday"), "hour")
        .agg(
            count("*").alias("trading_days"),
            F.sum(orders).alias("orders"),
            round_to_cents(F.sum("value")).alias("revenue"),
            F.max(orders).alias("peak_orders"),
            most_frequent(col("day"), orders).alias("peak_date"),
        )
    )


def country_days(silver: DataFrame) -> DataFrame:
    """Aggregate daily revenue per country, omitting days without sales."""
    sales_by_day = sales(silver).groupBy("country", sale_day().alias("date"))
    return sales_by_day.agg(revenue().alias("revenue"))


def gap_fill_daily_revenue(silver: DataFrame) -> DataFrame:
    """Return each country's daily revenue from first to last sale, filling gaps with zero."""
    next_sale_date = lead("date").over(Window.partitionBy("country").orderBy("date"))
    days_covered = coalesce(datediff(next_sale_date, "date"), lit(1))
    offset = col("offset")
    return (
        country_days(silver)
        .withColumn("days", days_covered)
        .withColumn("offset", explode(sequence(lit(0), col("days") - 1)))
        .select(
            "country",
            date_add("date", offset).alias("date"),
            when(offset == 0, col("revenue")).otherwise(0.0).alias("revenue"),
        )
    )


def daily_trend(silver: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue with trailing 7-day, 28-day and month-to-date totals."""
    country_window = Window.partitionBy("country").orderBy("date")
    month_to_date_window = Window.partitionBy(
        "country", trunc("date", "month")
    ).orderBy("date")

    def sum_revenue_over(window: WindowSpec) -> Column:
        return round_to_cents(F.sum("revenue").over(window))

    return gap_fill_daily_revenue(silver).withColumns(
        {
            "revenue_7d": sum_revenue_over(country_window.rowsBetween(-6, 0)),
            "revenue_28d": sum_revenue_over(country_window.rowsBetween(-27, 0)),
            "month_to_date": sum_revenue_over(month_to_date_window),
        }
    )


def unusual_days(
    silver: DataFrame,
    weeks: int = 8,
    min_trading_weeks: int = 6,
    threshold: float = 3.0,
) -> DataFrame:
    """Find days on which a country's revenue has an absolute z-score above ``threshold``.

    The baseline is the same weekday over the previous ``weeks`` weeks. A day is scored only if
    its baseline has at least ``min_trading_weeks`` non-zero values and is not constant.
    """
    country_window = Window.partitionBy("country").orderBy("date")
    revenue_lags = [
        lag("revenue", 7 * week, 0.0).over(country_window)
        for week in range(1, weeks + 1)
    ]
    baseline = [col("baseline")[week] for week in range(weeks)]
    mean = sum(baseline) / weeks
    stddev = sqrt(
        sum((value - col("expected")) ** 2 for value in baseline) / (weeks - 1)
    )
    return (
        gap_fill_daily_revenue(silver)
        .withColumn("baseline", array(*revenue_lags))
        .filter(size(array_remove("baseline", 0.0)) >= min_trading_weeks)
        .filter(array_min("baseline") < array_max("baseline"))
        .withColumn("expected", mean)
        .withColumn("spread", stddev)
        .withColumn("z_score", try_divide(col("revenue") - col("expected"), "spread"))
        .filter(F.abs("z_score") > threshold)
        .drop("baseline")
    )
