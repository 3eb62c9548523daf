"""Country name normalization and customer shipping country history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, desc, first

from tillhouse.functions.dates import sale_day
from tillhouse.functions.money import line_value, round_to_cents
from tillhouse.functions.ordering import most_frequent
from tillhouse.functions.text import normalize_text
from tillhouse.operators.joins import Lookup
from tillhouse.operators.periods import collapse_consecutive_days
from tillhouse.operators.sales import filter_customer_sales, sales


def country_dimension(silver: DataFrame) -> DataFrame:
    """Map each country spelling to a canonical name, with revenue per spelling and per country.

    The canonical name is the most frequent spelling. Spellings match if they differ only in
    case, whitespace or accent encoding. The Unicode collation handles the accent encoding.
    """
    country_window = Window.partitionBy(collate(normalize_text("country"), "UNICODE"))
    frequency_window = country_window.orderBy(desc("lines"), "country")
    return (
        sales(silver)
        .groupBy("country")
        .agg(count("*").alias("lines"), F.sum(line_value()).alias("value"))
        .select(
            "country",
            first("country").over(frequency_window).alias("country_name"),
            "lines",
            round_to_cents(col("value")).alias("revenue"),
            round_to_cents(F.sum("value").over(country_window)).alias(
                "country_revenue"
            ),
        )
    )


def customer_countries(silver: DataFrame) -> DataFrame:
    """Return the periods in which each customer's top daily country by line count is unchanged.

    Country names are normalized first so that spelling variants do not count as a change.
    """
    name_lookup = Lookup(
        country_dimension(silver).select("country", "country_name"), "country"
    )
    daily_counts_df = (
        filter_customer_sales(silver)
        .groupBy("customer_id", sale_day().alias("day"), "country")
        .count()
    )
    daily_countries_df = (
        name_lookup.join(daily_counts_df)
        .groupBy("customer_id", "day", "country_name")
        .agg(F.sum("count").alias("count"))
        .groupBy("customer_id", "day")
        .agg(most_frequent(col("country_name"), col("count")).alias("country"))
    )
    return collapse_consecutive_days(daily_countries_df, "customer_id", "country")
