"""Run streaming jobs over a data directory's tables until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.scratch import new_scratch_path
from tillhouse.streaming.feeds import FEEDS


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each streamed CSV line into bronze once, recording its source file."""
    return _run_feed(spark, data_dir, "bronze")


def stream_silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from an untyped bronze stream, deduplicating lines across all run dates."""
    return _run_feed(spark, data_dir, "silver")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running violation counts for the silver quality suite on uncleaned rows."""
    return _run_feed(spark, data_dir, "violations")


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time daily revenue mart from a silver stream."""
    return _run_feed(spark, data_dir, "daily_revenue")


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value from a silver stream."""
    return _run_feed(spark, data_dir, "customer_rfm")


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold in each seven-day sliding window."""
    return _run_feed(spark, data_dir, "trending_products")


def stream_unmatched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds to known customers who did not buy the product in the preceding 30 days."""
    return _run_feed(spark, data_dir, "unmatched_returns")


def _run_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return (
        FEEDS[feed].open(spark, data_dir, new_scratch_path(spark, "stream")).catch_up()
    )
