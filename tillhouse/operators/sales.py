"""Predicates and filters that classify invoice lines as sales or returns."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from tillhouse.config import CleaningRules
from tillhouse.operators.cleaning import passes


def sales(silver_df: DataFrame) -> DataFrame:
    """Return complete lines with a positive quantity and a finite price.

    Faulty runs have left returns, nulls and NaN in silver, so full-history reports need to
    filter again. All predicates are pushed down to the Parquet scan.
    """
    return silver_df.filter(passes(CleaningRules()) & (col("unit_price") < math.inf))


def filter_customer_sales(silver_df: DataFrame) -> DataFrame:
    """Return sales with a non-null customer ID."""
    return sales(silver_df).filter(col("customer_id").isNotNull())


def is_sale() -> Column:
    return col("quantity") > 0


def is_return() -> Column:
    """Match credit note lines with a negative quantity. Other negative lines are write-offs."""
    return (col("quantity") < 0) & col("invoice_no").startswith("C")


def filter_sales_and_returns(typed_bronze_df: DataFrame) -> DataFrame:
    """Keep sales and returns with a non-null invoice number, stock code and invoice date."""
    has_required_fields = (
        isnotnull("invoice_no") & isnotnull("stock_code") & isnotnull("invoice_date")
    )
    return typed_bronze_df.filter(has_required_fields & (is_sale() | is_return()))
