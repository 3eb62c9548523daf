"""Registry of live tables and the Parquet source tables they stream from."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.tables import stream_table
from tillhouse.streaming import layers, marts, refunds
from tillhouse.streaming.live_table import LiveTable


@dataclass(frozen=True)
class Feed:
    """A source ``table`` and the streaming job that builds a live table from it."""

    table: str
    build: Callable[[DataFrame, str], LiveTable]

    def open(self, spark: SparkSession, data_dir: str, folder: str) -> LiveTable:
        """Build the live table in ``folder``, ready to resume from its checkpoint."""
        return self.build(stream_table(spark, data_dir, self.table), folder)


FEEDS = {
    "bronze": Feed("csv_lines", layers.live_bronze),
    "silver": Feed("bronze_lines", layers.live_silver),
    "violations": Feed("bronze_typed", layers.live_violations),
    "daily_revenue": Feed("silver_lines", marts.live_daily_revenue),
    "customer_rfm": Feed("silver_lines", marts.live_customer_rfm),
    "trending_products": Feed("silver_lines", marts.live_trending_products),
    "unmatched_returns": Feed("bronze_typed", refunds.live_unmatched_returns),
}
