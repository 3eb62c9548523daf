"""Run the models on the tables in a data directory, holding out the latest days for backtesting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    categories,
    forecasts,
    retention,
    return_rates,
    segments,
    unusual_invoices,
)
from tillhouse.sources.tables import latest_run_date, read_table


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segments.cluster_customers(read_table(spark, data_dir, "silver_lines"))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and actual outcome for the latest 90 days."""
    silver = read_table(spark, data_dir, "silver_lines")
    return retention.churn(silver, _get_cutoff_date(silver, days_held_out=90))


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend for the latest 90 days."""
    silver = read_table(spark, data_dir, "silver_lines")
    return retention.customer_value(silver, _get_cutoff_date(silver, days_held_out=90))


def country_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's forecast and actual daily revenue for the latest 28 days."""
    silver = read_table(spark, data_dir, "silver_lines")
    return forecasts.country_revenue(silver, _get_cutoff_date(silver, days_held_out=28))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual weekly units for the latest four weeks."""
    silver = read_table(spark, data_dir, "silver_lines")
    return forecasts.product_demand(silver, _get_cutoff_date(silver, days_held_out=28))


def return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict return probabilities for the latest month of purchases with a known outcome."""
    bronze = read_table(spark, data_dir, "bronze_typed")
    return return_rates.score_purchases(
        bronze, _get_cutoff_date(bronze, days_held_out=60)
    )


def product_category_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each product's category from names and co-purchases, and add category totals."""
    return categories.discover_categories(read_table(spark, data_dir, "silver_lines"))


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each invoice's size, prices, time and product mix are for its customer."""
    return unusual_invoices.score_invoices(read_table(spark, data_dir, "bronze_typed"))


def _get_cutoff_date(lines: DataFrame, days_held_out: int) -> date:
    return (latest_run_date(lines) or date.today()) - timedelta(days=days_held_out)
