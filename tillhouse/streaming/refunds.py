"""Alerts on refunds to customers who have not recently bought the product."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, isnotnull, lit, unix_date

from tillhouse.functions.dates import sale_day
from tillhouse.operators.sales import is_return, is_sale, filter_sales_and_returns
from tillhouse.schema import LINE_KEY
from tillhouse.sources.batch_table import BatchTable
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.tables import collect_distinct_periods
from tillhouse.streaming.live_table import LiveTable


def live_unmatched_returns(
    typed_bronze: DataFrame, folder: str, days: int = 30
) -> LiveTable:
    """Maintain open alerts for returns with no matching sale in the preceding ``days`` days.

    A late-arriving sale closes the alerts it matches.

    Time is bucketed into periods of ``days`` days. Within a period, the return windows of a
    customer's purchases of a product all overlap, so they are stored as one merged interval.
    A return is checked against the intervals of its own period and the previous one.
    """
    spark = typed_bronze.sparkSession
    lines = (
        filter_sales_and_returns(typed_bronze)
        .filter(isnotnull("customer_id"))
        .select(*LINE_KEY, floor(unix_date(sale_day()) / days).alias("period"))
    )
    intervals = BatchTable(
        spark,
        f"{folder}/spans",
        _aggregate_sale_intervals(lines, days).schema,
        ["sold_in"],
    )
    alert_schema = lines.withColumn("is_open", lit(True)).schema
    alerts = KeyedTable(spark, f"{folder}/alerts", alert_schema, LINE_KEY)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        intervals.append(_aggregate_sale_intervals(batch_df, days), batch_id)
        returns = batch_df.filter(is_return())
        periods = collect_distinct_periods(returns, "period")
        periods += [period - 1 for period in periods]
        candidates = intervals.read(before=batch_id + 1).filter(
            col("sold_in").isin(periods)
        )
        open_alerts = alerts.read(before=batch_id).filter("is_open")
        closed = _join_sale_intervals(
            open_alerts, intervals.read(batch_id, batch_id + 1), "left_semi"
        )
        raised = _join_sale_intervals(returns.distinct(), candidates, "left_anti")
        changes = closed.withColumn("is_open", lit(False))
        alerts.upsert(
            changes.unionByName(raised.withColumn("is_open", lit(True))), batch_id
        )

    def read_open_alerts() -> DataFrame:
        return alerts.read().filter("is_open").select(*LINE_KEY)

    return LiveTable(
        spark, folder, lines.writeStream.foreachBatch(update_alerts), read_open_alerts
    )


def _aggregate_sale_intervals(lines: DataFrame, days: int) -> DataFrame:
    return (
        lines.filter(is_sale())
        .groupBy(
            col("customer_id").alias("buyer"),
            col("stock_code").alias("product"),
            col("period").alias("sold_in"),
        )
        .agg(
            F.min("invoice_date").alias("covered_from"),
            (F.max("invoice_date") + timedelta(days=days)).alias("covered_until"),
        )
    )


def _join_sale_intervals(
    returns: DataFrame, intervals: DataFrame, how: str
) -> DataFrame:
    """Join returns to the sale intervals that cover them.

    Both sides use plain shuffles, so adaptive query execution can split a skewed key's returns.
    """
    covered_period = explode(array("sold_in", col("sold_in") + 1))
    join_conditions = [
        col("customer_id") == col("buyer"),
        col("stock_code") == col("product"),
        col("period") == col("reaches"),
        col("invoice_date").between(col("covered_from"), col("covered_until")),
    ]
    return returns.join(
        intervals.withColumn("reaches", covered_period), join_conditions, how
    )
