"""Product analytics: rankings, canonical names, stock code families and demand patterns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    isnotnull,
    lag,
    lead,
    lit,
    nullif,
    trunc,
    try_divide,
    when,
)

from tillhouse.functions.dates import sale_day, sale_month
from tillhouse.functions.money import (
    to_integer_cents,
    line_value,
    revenue,
    round_to_cents,
)
from tillhouse.functions.ordering import most_frequent
from tillhouse.functions.text import upper_trim, normalize_text
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import Lookup
from tillhouse.operators.running import with_running_totals
from tillhouse.operators.sales import sales
from tillhouse.sources.scratch import materialize

# Standard demand classification thresholds (Syntetos, Boylan and Croston, 2005).
ADI_THRESHOLD = 1.32
CV_SQUARED_THRESHOLD = 0.49


def bestsellers(silver: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` products per country and month with revenue share and prior-month rank."""
    ranked_df = _rank_by_revenue(
        sales(silver).withColumn("sale_month", sale_month()), "country", "sale_month"
    ).withColumn("position", col("position").cast("int"))
    month_window = Window.partitionBy("country", "stock_code").orderBy("sale_month")
    sold_last_month = lag("sale_month").over(month_window) == add_months(
        "sale_month", -1
    )
    return ranked_df.select(
        "country",
        "sale_month",
        "position",
        "stock_code",
        "revenue",
        _revenue_share(col("cents")).alias("share"),
        when(sold_last_month, lag("position").over(month_window)).alias(
            "previous_position"
        ),
    ).filter(col("position") <= top)


def abc_classes(
    silver: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes based on the cumulative revenue share of higher-ranked products."""

    def is_prior_share_below(percent: int) -> Column:
        return col("cents_before") * 100 < col("cents_total") * percent

    abc_class = when(is_prior_share_below(a_percent), "A").when(
        is_prior_share_below(b_percent), "B"
    )
    return _rank_by_revenue(sales(silver)).select(
        "stock_code",
        "position",
        "revenue",
        _revenue_share(col("cents_before") + col("cents")).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def product_dimension(silver: DataFrame) -> DataFrame:
    """Build one row per normalized stock code, named by its most frequent normalized description.

    Sales are pre-aggregated by raw code and description, so each variant is normalized only once.
    """

    def build_aggs(
        lines: Column, first: Column | str, last: Column | str, value: Column | str
    ) -> list:
        return [
            F.sum(lines).alias("lines"),
            F.min(first).alias("first_sold"),
            F.max(last).alias("last_sold"),
            F.sum(value).alias("value"),
        ]

    merge_aggs = build_aggs(col("lines"), "first_sold", "last_sold", "value")
    return (
        sales(silver)
        .groupBy("stock_code", "description")
        .agg(*build_aggs(lit(1), sale_day(), sale_day(), line_value()))
        .groupBy(
            normalize_text("stock_code").alias("product_code"),
            nullif(normalize_text("description"), lit("")).alias("name"),
        )
        .agg(*merge_aggs, count_distinct("description").alias("spellings"))
        .groupBy("product_code")
        .agg(
            most_frequent(col("name"), col("lines")).alias("product_name"),
            F.sum("spellings").alias("spellings"),
            F.min("first_sold").alias("first_sold"),
            F.max("last_sold").alias("last_sold"),
            round_to_cents(F.sum("value")).alias("revenue"),
        )
    )


def code_families(silver: DataFrame) -> DataFrame:
    """Group stock codes into families linked by shared descriptions, with revenue per family.

    A family is a connected component. Codes that share a description each get one edge to the
    minimum code, which avoids pairwise edges.
    """
    descriptions_df = materialize(
        sales(silver)
        .groupBy("stock_code", "description")
        .agg(F.sum(line_value()).alias("value"))
        .select(
            "stock_code",
            nullif(upper_trim("description"), lit("")).alias("name"),
            "value",
        ),
        "spellings",
    )
    shared_name_lookup = Lookup(
        descriptions_df.filter(isnotnull("name"))
        .groupBy("name")
        .agg(F.min("stock_code").alias("other"), F.max("stock_code").alias("last_code"))
        .filter(col("other") != col("last_code")),
        "name",
    )
    edges_df = shared_name_lookup.join(descriptions_df).select(
        col("stock_code").alias("node"), "other"
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "stock_code"
    )
    codes_df = materialize(
        descriptions_df.groupBy("stock_code")
        .agg(F.sum("value").alias("value"))
        .join(components_df, "stock_code", "left")
        .withColumn("component", coalesce("component", "stock_code")),
        "codes",
    )
    families_df = codes_df.groupBy("component").agg(
        F.min("stock_code").alias("family_code"),
        count("*").alias("family_size"),
        round_to_cents(F.sum("value")).alias("family_revenue"),
    )
    return Lookup(families_df, "component").join(codes_df).drop("component", "value")


def sales_gaps(silver: DataFrame, min_expected: float = 10.0) -> DataFrame:
    """Find suspected stock-outs: sales gaps with at least ``min_expected`` expected lines.

    The expected count is based on the product's share of all sale lines between its first and
    last sale date, so store closures and low seasons do not cause false positives.
    """
    product_daily_df = materialize(
        sales(silver)
        .groupBy("stock_code", sale_day().alias("day"))
        .agg(count("*").alias("lines"), F.sum(line_value()).alias("value")),
        "product-days",
    )
    shop_daily_df = product_daily_df.groupBy("day").agg(
        F.sum("lines").alias("shop_lines")
    )
    # One row per calendar day, so small enough to broadcast at any data size.
    shop_totals_df = broadcast(
        with_running_totals(shop_daily_df, [], ["day"], shop=col("shop_lines"))
    )

    product_window = Window.partitionBy("stock_code")
    day_window = product_window.orderBy("day")
    cumulative_shop_lines = col("shop_before") + col("shop_lines")
    lifetime_shop_lines = F.max(cumulative_shop_lines).over(product_window) - F.min(
        "shop_before"
    ).over(product_window)
    gap_shop_lines = (
        lead("shop_before").over(day_window) - cumulative_shop_lines
    ).cast("double")

    def estimate_for_gap(measure: str) -> Column:
        return (
            F.sum(measure).over(product_window) * gap_shop_lines / lifetime_shop_lines
        )

    return (
        product_daily_df.join(shop_totals_df, "day")
        .select(
            "stock_code",
            col("day").alias("last_sold"),
            lead("day").over(day_window).alias("next_sold"),
            estimate_for_gap("lines").alias("expected_lines"),
            estimate_for_gap("value").alias("expected_revenue"),
        )
        .filter(col("expected_lines") >= min_expected)
    )


def demand_patterns(silver: DataFrame) -> DataFrame:
    """Classify each product's weekly demand as smooth, erratic, intermittent or lumpy.

    ``interval_weeks`` is the average demand interval (ADI), and ``variation`` is the squared
    coefficient of variation of units in weeks with sales. Only smooth demand suits a simple
    forecast; the other patterns need safety stock. A product sold in a single week is ``one_off``.
    """
    week = col("week")
    units = col("units")
    week_count = count("*")
    sales_by_week = sales(silver).groupBy(
        "stock_code", trunc(sale_day(), "week").alias("week")
    )
    has_high_adi = col("interval_weeks") >= ADI_THRESHOLD
    has_high_variation = col("variation") >= CV_SQUARED_THRESHOLD
    pattern = (
        when(col("sale_weeks") == 1, "one_off")
        .when(has_high_adi & has_high_variation, "lumpy")
        .when(has_high_adi, "intermittent")
        .when(has_high_variation, "erratic")
        .otherwise("smooth")
    )
    avg_interval = try_divide(datediff(F.max(week), F.min(week)), 7 * (week_count - 1))
    squared_total = F.sum(units) * F.sum(units)
    return (
        sales_by_week.agg(F.sum("quantity").cast("double").alias("units"))
        .groupBy("stock_code")
        .agg(
            week_count.alias("sale_weeks"),
            avg(units).alias("mean_units"),
            avg_interval.alias("interval_weeks"),
            ((week_count * F.sum(units * units) - squared_total) / squared_total).alias(
                "variation"
            ),
        )
        .withColumn("pattern", pattern)
    )


def _rank_by_revenue(sales_df: DataFrame, *group_cols: str) -> DataFrame:
    """Rank products by descending revenue in each group, with running totals in integer cents."""
    products_df = sales_df.groupBy(*group_cols, "stock_code").agg(
        revenue().alias("revenue")
    )
    products_df = products_df.withColumn("cents", to_integer_cents(col("revenue")))
    order_cols = [desc("revenue"), "stock_code"]
    ranked_df = with_running_totals(
        products_df, group_cols, order_cols, cents=col("cents"), products=lit(1)
    )
    return ranked_df.withColumn("position", col("products_before") + 1)


def _revenue_share(cents: Column) -> Column:
    return try_divide(cents.cast("double"), col("cents_total").cast("double"))
