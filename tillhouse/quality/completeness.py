"""Completeness reports: missing invoices and late-arriving data per month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, last_day, lit, regexp_substr

from tillhouse.functions.dates import sale_month
from tillhouse.functions.money import revenue
from tillhouse.operators.running import with_previous_value
from tillhouse.operators.sales import sales
from tillhouse.schema import LINE_KEY


def numbering_gaps(bronze: DataFrame) -> DataFrame:
    """Return the ranges of invoice numbers missing between delivered invoices.

    Invoices and credit notes share one sequence, so only the numeric part is compared. The input
    must be bronze: silver drops credit notes, so each would appear as a gap.
    """
    number = col("number")
    previous_number = col("previous")
    numeric_part = regexp_substr("invoice_no", lit(r"\d+")).try_cast("bigint")
    invoice_numbers = (
        bronze.groupBy(numeric_part.alias("number"))
        .agg(F.min("ingest_date").alias("next_delivered"))
        .filter(number.isNotNull())
    )
    return (
        with_previous_value(invoice_numbers, [], ["number"], number, "previous")
        .filter(number - previous_number > 1)
        .select(
            (previous_number + 1).alias("first_missing"),
            (number - 1).alias("last_missing"),
            (number - previous_number - 1).alias("missing"),
            "next_delivered",
        )
    )


def month_build_up(silver: DataFrame) -> DataFrame:
    """Return new lines, new revenue and cumulative share of lines per sale month and run date.

    Each line is counted once, on its first ingest date. The cumulative share shows how long after
    month end the period can be closed.
    """
    month_window = Window.partitionBy("sale_month")
    cumulative_lines = F.sum("new_lines").over(month_window.orderBy("ingest_date"))
    return (
        sales(silver)
        .groupBy(*LINE_KEY)
        .agg(F.min("ingest_date").alias("ingest_date"))
        .groupBy(sale_month().alias("sale_month"), "ingest_date")
        .agg(count("*").alias("new_lines"), revenue().alias("new_revenue"))
        .withColumn("days_after_month", datediff("ingest_date", last_day("sale_month")))
        .withColumn(
            "known_share", cumulative_lines / F.sum("new_lines").over(month_window)
        )
    )
