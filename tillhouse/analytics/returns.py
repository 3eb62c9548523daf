"""Returns and write-offs, read from typed bronze because silver drops them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tillhouse.analytics.prices import compute_median_prices
from tillhouse.functions.dates import sale_day, sale_month
from tillhouse.functions.money import is_finite, line_value, round_to_cents
from tillhouse.operators.cleaning import deduplicate
from tillhouse.operators.joins import Lookup
from tillhouse.operators.running import with_previous_value, with_running_totals
from tillhouse.operators.sales import is_return, is_sale, filter_sales_and_returns
from tillhouse.schema import LINE_KEY
from tillhouse.sources.scratch import materialize

_CUSTOMER_PRODUCT_KEYS = ("customer_id", "stock_code")


def net_revenue(typed_bronze: DataFrame) -> DataFrame:
    """Aggregate sold and returned units and revenue per product, counting duplicate lines once."""

    def sum_abs_if(condition: Column, amount: Column) -> Column:
        return F.sum(when(condition, F.abs(amount)).otherwise(0))

    units = col("quantity").cast("bigint")
    price = col("unit_price")
    return (
        filter_sales_and_returns(typed_bronze)
        .filter((price >= 0) & is_finite(price))
        .select(*LINE_KEY)
        .distinct()
        .groupBy("stock_code")
        .agg(
            sum_abs_if(is_sale(), units).alias("units_sold"),
            sum_abs_if(is_return(), units).alias("units_returned"),
            round_to_cents(sum_abs_if(is_sale(), line_value())).alias("gross_revenue"),
            round_to_cents(sum_abs_if(is_return(), line_value())).alias("refunds"),
        )
        .withColumn(
            "net_revenue", round_to_cents(col("gross_revenue") - col("refunds"))
        )
        .withColumn("return_rate", try_divide("units_returned", "units_sold"))
    )


def match_returns(typed_bronze: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of the product as of the return time.

    This as-of join unions sales and returns into one timeline and forward-fills the latest
    sale, which avoids joining each return to every earlier sale. Sales of products that the
    customer never returned are filtered out first.
    """
    returns_df, sales_df = _get_returns_and_candidate_sales(typed_bronze)
    purchases_df = sales_df.groupBy(*_CUSTOMER_PRODUCT_KEYS, "invoice_date").agg(
        F.min("invoice_no").alias("invoice_no")
    )
    timeline_df = returns_df.distinct().unionByName(
        purchases_df, allowMissingColumns=True
    )
    # Purchases have a null quantity and nulls sort first, so one with the same timestamp matches.
    order_cols = ["invoice_date", "quantity", "invoice_no", "unit_price"]
    purchase = when(isnull("quantity"), struct("invoice_date", "invoice_no"))
    sold_at = col("sale.invoice_date")
    return (
        with_previous_value(
            timeline_df, _CUSTOMER_PRODUCT_KEYS, order_cols, purchase, "sale"
        )
        .filter(isnotnull("quantity"))
        .select(
            *LINE_KEY,
            col("sale.invoice_no").alias("sale_invoice_no"),
            sold_at.alias("sold_at"),
            datediff(sale_day(), sold_at.cast("date")).alias("days_kept"),
        )
    )


def allocate_returns(typed_bronze: DataFrame) -> DataFrame:
    """Find partially or fully returned sale lines by allocating returns in FIFO order.

    This restates revenue in the period of the sale. A return is capped at the units the customer
    held at the time, and the total excess equals the largest deficit in the running balance.
    The remaining units are allocated to the oldest purchases using running totals, so there is
    no need for a queue or a pairwise join of returns to sales.
    """
    returns_df, sales_df = _get_returns_and_candidate_sales(typed_bronze)
    timeline_df = (
        returns_df.filter(isnotnull("customer_id")).unionByName(sales_df).distinct()
    )
    units = col("quantity").cast("bigint")
    zero = lit(0)
    order_cols = ["invoice_date", desc("quantity"), "invoice_no", "unit_price"]
    measures = {"sold": greatest(units, zero), "back": greatest(-units, zero)}
    running_totals_df = materialize(
        with_running_totals(
            timeline_df, _CUSTOMER_PRODUCT_KEYS, order_cols, **measures
        ),
        "held-units",
    )
    min_balance = least(F.min(col("sold_before") - col("back_before") + units), zero)
    accepted_returns_df = running_totals_df.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(
        (F.max("back_total") + min_balance).alias("taken")
    )
    allocated_units = least(units, col("taken") - col("sold_before"))
    return (
        Lookup(accepted_returns_df, *_CUSTOMER_PRODUCT_KEYS)
        .join(running_totals_df.filter(is_sale()))
        .select(*LINE_KEY, allocated_units.alias("units_returned"))
        .filter(col("units_returned") > 0)
        .withColumn("net_value", (units - col("units_returned")) * col("unit_price"))
    )


def write_offs(typed_bronze: DataFrame) -> DataFrame:
    """Aggregate stock write-offs and their lost revenue by month, product and remark.

    A write-off is a negative-quantity line that is not on a credit note; duplicates count once.
    It has no price of its own, so it is valued at the product's median selling price.
    """
    valid_df = typed_bronze.dropna(subset=["invoice_no", "stock_code", "invoice_date"])
    write_offs_df = valid_df.filter((col("quantity") < 0) & ~is_return()).select(
        *LINE_KEY, "description"
    )
    monthly_df = (
        deduplicate(write_offs_df, LINE_KEY)
        .groupBy(
            "stock_code",
            sale_month().alias("month"),
            col("description").alias("remark"),
        )
        .agg(count("*").alias("lines"), (-F.sum("quantity")).alias("units"))
    )
    priced_df = compute_median_prices(typed_bronze).join(
        monthly_df, "left", median="usual_price"
    )
    return priced_df.withColumn(
        "lost_revenue", round_to_cents(col("units") * col("usual_price"))
    )


def _get_returns_and_candidate_sales(
    typed_bronze: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Select all returns, and the sales to known customers of products they have ever returned."""
    lines_df = filter_sales_and_returns(typed_bronze).select(*LINE_KEY)
    returns_df = lines_df.filter(is_return())
    return_key_lookup = Lookup(
        returns_df.select(*_CUSTOMER_PRODUCT_KEYS).dropna().distinct(),
        *_CUSTOMER_PRODUCT_KEYS,
    )
    return returns_df, return_key_lookup.join(
        lines_df.filter(is_sale() & isnotnull("customer_id")), "left_semi"
    )
