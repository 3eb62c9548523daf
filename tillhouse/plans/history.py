"""History tables that span all run dates and are updated incrementally per run date."""

import operator
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
)
from pyspark.sql.types import StructType

from tillhouse.config import LakeConfig, RunDate, parse_run_date
from tillhouse.errors import ConfigError
from tillhouse.functions.dates import day_key, month_key, matches_day_keys, sale_day
from tillhouse.functions.money import is_finite, line_value
from tillhouse.functions.ordering import nulls_last_key
from tillhouse.functions.parsing import to_identifier
from tillhouse.operators.marts import (
    has_non_negative_value,
    rfm_columns,
    sales_measures,
)
from tillhouse.operators.sales import filter_customer_sales
from tillhouse.plans.events import log_event
from tillhouse.plans.silver import read_silver
from tillhouse.schema import LINE_COLUMNS, LINE_KEY
from tillhouse.sources.folders import get_last_modified_time, list_subfolders
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.layers import (
    read_drifting,
    read_partitions,
    overwrite_run_partitions,
    dynamic_overwrite_writer,
    list_run_dates,
)
from tillhouse.sources.tables import collect_distinct_periods

_SNAPSHOT_COLUMNS = (
    "snapshot_date date, last_order_date date, recency_days int, frequency_orders bigint, "
    "monetary_value double"
)


def run_history(
    spark: SparkSession, config: LakeConfig, run_date: RunDate | None = None
) -> None:
    """Merge a silver run date into the line history, daily revenue mart and RFM snapshots."""
    run_date = parse_run_date(run_date)
    path = config.layer_path("history")
    if run_date not in (run_dates := list_run_dates(spark, config, "silver")):
        raise ConfigError(f"the silver layer has no run date {run_date}")
    silver_df = read_silver(spark, config)
    incoming_df = silver_df.filter(col("ingest_date") == run_date)
    LineHistory(spark, f"{path}/lines", silver_df.schema).merge(incoming_df)
    AllTimeDailyRevenue(spark, f"{path}/daily_revenue").apply(
        silver_df, run_date, run_date
    )
    snapshots_path = f"{path}/customer_rfm"
    prior_dates = run_dates[: run_dates.index(run_date)]
    if prior_dates and _snapshot_is_current(spark, config, snapshots_path, prior_dates):
        add_rfm_snapshot(silver_df, snapshots_path, run_date, previous=prior_dates[-1])
    else:
        store_rfm_snapshots(silver_df, snapshots_path, [run_date])
    log_event("history", "write_done", run_date, path=path)


class LineHistory:
    """Deduplicated sales lines, keeping the version from the latest run date.

    Each line tracks the run dates it was ingested on, which makes merges idempotent and
    order-independent.
    """

    def __init__(self, spark: SparkSession, path: str, silver_schema: StructType):
        tracking_fields = StructType.fromDDL("run_dates array<date>, sale_month int")
        schema = StructType(
            [*(silver_schema[name] for name in LINE_COLUMNS), *tracking_fields]
        )
        self.table = KeyedTable(
            spark, path, schema, LINE_KEY, ["sale_month"], reader=read_drifting
        )

    def merge(self, silver_df: DataFrame) -> None:
        """Upsert the lines of one or more run dates.

        The key includes the invoice timestamp, so incoming lines can only match existing lines
        from the same day. Both are merged in one aggregation, and only incoming keys are written.
        """
        versions_df = silver_df.select(
            *LINE_COLUMNS, "ingest_date", lit(True).alias("came")
        )
        if not self.table.is_empty():
            existing_df = self.table.read().filter(
                matches_day_keys(collect_distinct_periods(silver_df, day_key()))
            )
            versions_df = versions_df.unionByName(
                existing_df.select(
                    *LINE_COLUMNS, explode("run_dates").alias("ingest_date")
                ),
                allowMissingColumns=True,
            )
        text_sort_key = nulls_last_key("description", "country").alias("text")
        merged_df = versions_df.groupBy(*LINE_KEY).agg(
            F.min(struct(-unix_date("ingest_date"), text_sort_key))["text"].alias(
                "text"
            ),
            sort_array(collect_set("ingest_date")).alias("run_dates"),
            bool_or("came").alias("came"),
        )
        month = month_key().alias("sale_month")
        self.table.upsert(
            merged_df.filter("came").select(*LINE_KEY, "text.*", "run_dates", month)
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *LINE_COLUMNS,
            array_min("run_dates").alias("first_ingest_date"),
            array_max("run_dates").alias("last_ingest_date"),
            size("run_dates").cast("bigint").alias("deliveries"),
        )


class AllTimeDailyRevenue:
    """Daily revenue mart built from lines deduplicated across all run dates.

    Distinct counts are not additive, so any day that receives new rows is recomputed. Each day
    tracks its first and last run date to limit recomputation to that range of partitions.
    """

    SCHEMA = "date date, revenue double, orders bigint, customers bigint, last_ds date, first_ds date"

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, StructType.fromDDL(self.SCHEMA), ["date"])

    def apply(self, silver_df: DataFrame, start_date: date, end_date: date) -> None:
        """Recompute the days affected by the inclusive run date range, using all of silver."""
        lines_df = silver_df.filter(
            has_non_negative_value()
            & is_finite(line_value())
            & isnotnull("invoice_date")
        )
        lines_df = lines_df.withColumn("date", sale_day())
        affected_lines_df = lines_df.filter(
            col("ingest_date").between(start_date, end_date)
        )
        if not self.table.is_empty():
            # One row per calendar day, so small enough to broadcast at any data size.
            affected_dates_df = broadcast(affected_lines_df.select("date").distinct())
            existing_df = self.table.read().join(affected_dates_df, "date", "left_semi")
            scan_start, scan_end = existing_df.agg(
                least(F.min("first_ds"), lit(start_date)),
                greatest(F.max("last_ds"), lit(end_date)),
            ).first()
            affected_lines_df = lines_df.filter(
                col("ingest_date").between(scan_start, scan_end)
            )
            affected_lines_df = affected_lines_df.join(
                affected_dates_df, "date", "left_semi"
            )
        self.table.upsert(self._summarize(affected_lines_df))

    def read(self) -> DataFrame:
        return self.table.read().drop("first_ds")

    @staticmethod
    def _summarize(lines_df: DataFrame) -> DataFrame:
        def build_run_date_bounds(start_col: str, end_col: str) -> list:
            return [F.min(start_col).alias("first_ds"), F.max(end_col).alias("last_ds")]

        return (
            lines_df.groupBy("date", *LINE_KEY)
            .agg(*build_run_date_bounds("ingest_date", "ingest_date"))
            .groupBy("date", "invoice_no", "customer_id")
            .agg(
                F.sum(line_value()).alias("value"),
                *build_run_date_bounds("first_ds", "last_ds"),
            )
            .groupBy("date")
            .agg(*sales_measures(), *build_run_date_bounds("first_ds", "last_ds"))
        )


def compute_lifetime_rfm(
    silver_df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute lifetime RFM per known customer from the data ingested as of each snapshot date.

    Sales are pre-aggregated by customer and run date, counting each invoice on the date it was
    first ingested. This bounds even the largest customer's window to one row per run date.
    """
    sales_df = filter_customer_sales(silver_df).filter(
        col("ingest_date") <= max(snapshot_dates, default=None)
    )
    amounts_df = sales_df.select(
        "customer_id",
        "ingest_date",
        sale_day().alias("day"),
        line_value().alias("value"),
    )
    invoices_df = sales_df.groupBy("customer_id", "invoice_no").agg(
        F.min("ingest_date").alias("ingest_date")
    )
    run_totals_df = (
        amounts_df.unionByName(invoices_df, allowMissingColumns=True)
        .groupBy("customer_id", "ingest_date")
        .agg(
            F.max("day").alias("day"),
            count("invoice_no").alias("invoices"),
            F.sum("value").alias("value"),
        )
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("ingest_date")
    lifetime_df = run_totals_df.withColumns(
        {
            "last_order_date": F.max("day").over(cumulative_window),
            "frequency_orders": F.sum("invoices").over(cumulative_window),
            "monetary_value": F.sum("value").over(cumulative_window),
            "next_run": lead("ingest_date").over(cumulative_window),
        }
    )
    effective_dates = F.filter(
        lit(list(snapshot_dates)).cast("array<date>"),
        lambda day: (day >= col("ingest_date"))
        & (isnull("next_run") | (day < col("next_run"))),
    )
    return lifetime_df.withColumn("snapshot", explode(effective_dates)).select(
        rfm_columns(col("snapshot"))
    )


def store_rfm_snapshots(
    silver_df: DataFrame, path: str, snapshot_dates: Sequence[date]
) -> None:
    """Rebuild the given snapshot partitions from all of silver, leaving the others unchanged."""
    history_df = silver_df.filter(
        col("ingest_date") <= max(snapshot_dates, default=None)
    )
    _update_seen_invoices(
        history_df, path, collect_distinct_periods(history_df, "ingest_date")
    )
    _write_snapshots(compute_lifetime_rfm(silver_df, snapshot_dates), path)


def add_rfm_snapshot(
    silver_df: DataFrame, path: str, run_date: date, previous: date
) -> None:
    """Build a snapshot incrementally from the run date's silver rows and the previous snapshot.

    Each run date's invoices are stored alongside the snapshots to avoid double-counting
    invoices that were already ingested on an earlier run date.
    """
    spark = silver_df.sparkSession
    incoming_df = silver_df.filter(col("ingest_date") == run_date)
    seen_invoices_df = _update_seen_invoices(incoming_df, path, [run_date]).filter(
        col("ingest_date") <= previous
    )
    orders_df = (
        filter_customer_sales(incoming_df)
        .groupBy("customer_id", _customer_id_as_string(silver_df), "invoice_no")
        .agg(F.max(sale_day()).alias("day"), F.sum(line_value()).alias("value"))
        .join(
            seen_invoices_df.dropDuplicates(["customer", "invoice_no"]),
            ["customer", "invoice_no"],
            "left",
        )
        .select("customer_id", "day", isnull("ingest_date").cast("bigint"), "value")
    )
    totals_df = (
        read_rfm_snapshots(spark, path, silver_df.schema, [previous])
        .select("customer_id", "last_order_date", "frequency_orders", "monetary_value")
        .union(orders_df)
        .groupBy("customer_id")
        .agg(
            F.max("last_order_date").alias("last_order_date"),
            F.sum("frequency_orders").alias("frequency_orders"),
            F.sum("monetary_value").alias("monetary_value"),
        )
    )
    _write_snapshots(totals_df.select(rfm_columns(lit(run_date))), path)


def read_rfm_snapshots(
    spark: SparkSession,
    path: str,
    silver_schema: StructType,
    snapshot_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Read RFM snapshots (all by default), casting customer IDs to the current silver type."""
    partition_names = list_subfolders(spark, path)
    if snapshot_dates is not None:
        partition_names = [
            name
            for day in snapshot_dates
            if (name := f"snapshot_date={day}") in partition_names
        ]
    schema = StructType(
        [silver_schema["customer_id"], *StructType.fromDDL(_SNAPSHOT_COLUMNS)]
    )
    partition_paths = [f"{path}/{name}" for name in partition_names]
    return read_drifting(spark, path, partition_paths, schema).select(schema.names)


def _snapshot_is_current(
    spark: SparkSession, config: LakeConfig, path: str, run_dates: Sequence[date]
) -> bool:
    """Check that the snapshots were written in run date order, each after its silver partition."""
    snapshot_mtimes = [
        get_last_modified_time(spark, f"{path}/snapshot_date={day}") or 0
        for day in run_dates
    ]
    silver_mtimes = [
        get_last_modified_time(spark, config.run_path("silver", day)) or 0
        for day in run_dates
    ]
    return snapshot_mtimes == sorted(snapshot_mtimes) and all(
        map(operator.gt, snapshot_mtimes, silver_mtimes)
    )


def _customer_id_as_string(silver_df: DataFrame) -> Column:
    source_type = silver_df.schema["customer_id"].dataType
    return to_identifier(col("customer_id"), source_type).alias("customer")


def _update_seen_invoices(
    silver_df: DataFrame, path: str, run_dates: Sequence[date]
) -> DataFrame:
    """Overwrite the invoice partitions for ``run_dates`` and return all stored invoices."""
    invoices_df = filter_customer_sales(silver_df).select(
        _customer_id_as_string(silver_df), "invoice_no", "ingest_date"
    )
    overwrite_run_partitions(invoices_df.distinct(), f"{path}_invoices", run_dates)
    return read_partitions(
        silver_df.sparkSession, f"{path}_invoices", invoices_df.schema
    )


def _write_snapshots(snapshots_df: DataFrame, path: str) -> None:
    rebalanced_df = snapshots_df.hint("rebalance", "snapshot_date")
    dynamic_overwrite_writer(rebalanced_df, "snapshot_date").parquet(path)
