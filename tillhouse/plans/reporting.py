"""Reporting job: run any report or model against the lake as of a run date."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.analytics import (
    baskets,
    countries,
    customers,
    invoices,
    prices,
    products,
    returns,
    revenue,
    sketches,
)
from tillhouse.config import LakeConfig, RunDate, parse_run_date
from tillhouse.errors import ConfigError
from tillhouse.models import (
    categories,
    forecasts,
    recommendations,
    retention,
    return_rates,
    segments,
    unusual_invoices,
)
from tillhouse.plans.events import log_event
from tillhouse.plans.silver import read_silver, read_typed_bronze
from tillhouse.quality import completeness, deliveries, operations, repairs, rules
from tillhouse.sources.csv_files import read_delivered_lines, read_delivery
from tillhouse.sources.layers import overwrite_and_count, list_run_dates_between


def _load_silver(spark: SparkSession, config: LakeConfig, last: date) -> DataFrame:
    first = _run_dates_until(spark, config, "silver", last)[0]
    return read_silver(spark, config).filter(col("ingest_date").between(first, last))


def _load_bronze(spark: SparkSession, config: LakeConfig, last: date) -> DataFrame:
    """Read typed bronze rows through ``last``. Unlike silver, bronze includes returns."""
    return read_typed_bronze(
        spark, config, *_run_dates_until(spark, config, "bronze", last)
    )


def _load_raw_delivery(
    spark: SparkSession, config: LakeConfig, run_date: date
) -> DataFrame:
    return read_delivery(spark, config, run_date).withColumn(
        "ingest_date", lit(run_date)
    )


def _load_validation_reports(
    spark: SparkSession, config: LakeConfig, last: date
) -> DataFrame:
    run_dates = _run_dates_until(spark, config, "quality", last)
    paths = [config.run_path("quality", run_date) for run_date in run_dates]
    return spark.read.text(paths, wholetext=True, recursiveFileLookup=True).toDF(
        "report_text"
    )


def _run_dates_until(
    spark: SparkSession, config: LakeConfig, layer: str, last: date
) -> list[date]:
    if run_dates := list_run_dates_between(spark, config, layer, date.min, last):
        return run_dates
    raise ConfigError(f"the {layer} layer has no run date up to {last}")


@dataclass(frozen=True)
class Report:
    """A report's build function and the reader that loads its input for a run date.

    If ``looks_ahead`` is set, ``build`` also receives the run date as the prediction start date.
    If ``follows_rules`` is set, it also receives the lake's cleaning rules.
    """

    build: Callable[..., DataFrame]
    read: Callable[[SparkSession, LakeConfig, date], DataFrame] = _load_silver
    looks_ahead: bool = False
    follows_rules: bool = False


REPORTS = {
    "csv_line_audit": Report(deliveries.audit_files, read_delivered_lines),
    "csv_malformed_lines": Report(deliveries.malformed_lines, read_delivered_lines),
    "csv_record_repair": Report(repairs.rejoined_records, read_delivered_lines),
    "bronze_column_profile": Report(deliveries.column_profile, _load_raw_delivery),
    "quality_report_history": Report(
        operations.check_history, _load_validation_reports
    ),
    "delivery_overlap": Report(deliveries.overlap),
    "run_date_drift": Report(deliveries.drift),
    "month_completeness": Report(completeness.month_build_up),
    "line_corrections": Report(deliveries.corrections),
    "stored_total_audit": Report(deliveries.stored_totals),
    "invoice_number_gaps": Report(completeness.numbering_gaps, _load_bronze),
    "silver_stage_counts": Report(rules.stage_counts, _load_bronze, follows_rules=True),
    "silver_dedup_repeatable": Report(
        rules.duplicate_groups, _load_bronze, follows_rules=True
    ),
    "layer_reconciliation": Report(
        rules.reconciliation, _load_bronze, follows_rules=True
    ),
    "missing_value_fill": Report(
        repairs.filled_from_invoice, _load_bronze, follows_rules=True
    ),
    "invoice_totals": Report(invoices.invoice_totals),
    "rebooked_invoices": Report(invoices.rebooked),
    "amended_invoices": Report(invoices.amended),
    "revenue_by_month_and_country": Report(revenue.monthly_report),
    "revenue_bridge": Report(revenue.monthly_bridge),
    "daily_revenue_trend": Report(revenue.daily_trend),
    "daily_revenue_anomalies": Report(revenue.unusual_days),
    "trading_hours": Report(revenue.weekly_rhythm),
    "country_dimension": Report(countries.country_dimension),
    "customer_country_history": Report(countries.customer_countries),
    "top_products_per_country": Report(products.bestsellers),
    "product_abc_classes": Report(products.abc_classes),
    "product_dimension": Report(products.product_dimension),
    "product_code_families": Report(products.code_families),
    "product_sales_gaps": Report(products.sales_gaps),
    "product_demand_patterns": Report(products.demand_patterns),
    "product_discount_costs": Report(prices.discount_costs),
    "product_price_history": Report(prices.price_periods),
    "price_outliers": Report(prices.price_outliers),
    "price_elasticity": Report(prices.elasticities),
    "product_net_revenue": Report(returns.net_revenue, _load_bronze),
    "returns_matched_to_sales": Report(returns.match_returns, _load_bronze),
    "returns_allocated_to_sales": Report(returns.allocate_returns, _load_bronze),
    "write_off_costs": Report(returns.write_offs, _load_bronze),
    "rfm_scores": Report(customers.rfm_scores),
    "rfm_segment_migration": Report(customers.segment_migration),
    "customer_monthly_flows": Report(customers.monthly_flows),
    "cohort_retention": Report(customers.cohort_retention),
    "rolling_active_customers": Report(customers.rolling_active),
    "customer_concentration": Report(customers.revenue_concentration),
    "purchase_intervals": Report(customers.purchase_intervals),
    "repeat_purchase_curve": Report(customers.repeat_purchase_curve),
    "customer_panel_sample": Report(customers.panel_sample),
    "basket_pairs": Report(baskets.pair_rules),
    "frequent_itemsets": Report(baskets.bundles),
    "product_centrality": Report(baskets.centrality),
    "approx_country_performance": Report(sketches.country_estimates),
    "approx_order_value_quantiles": Report(sketches.order_value_quantiles),
    "approx_frequent_products": Report(sketches.frequent_products),
    "rfm_clusters": Report(segments.cluster_customers),
    "product_category_discovery": Report(categories.discover_categories),
    "invoice_anomaly_scores": Report(unusual_invoices.score_invoices, _load_bronze),
    "churn_prediction": Report(retention.churn, looks_ahead=True),
    "customer_value_forecast": Report(retention.customer_value, looks_ahead=True),
    "product_recommendations": Report(recommendations.recommend, looks_ahead=True),
    "country_revenue_forecast": Report(forecasts.country_revenue, looks_ahead=True),
    "product_demand_forecast": Report(forecasts.product_demand, looks_ahead=True),
    "return_risk": Report(
        return_rates.score_recent_purchases, _load_bronze, looks_ahead=True
    ),
}

# Ground-truth labels for backtesting. They are meaningless for future dates.
_LABEL_COLUMNS = ("churned", "actual_value", "actual_revenue", "actual_units")


def run_report(
    spark: SparkSession, config: LakeConfig, name: str, run_date: RunDate | None = None
) -> int:
    """Overwrite ``ds=<date>/<name>`` in the reports layer, then log and return the row count.

    Later run dates are excluded, so reports for past dates are reproducible.
    """
    if name not in REPORTS:
        raise ConfigError(f"unknown report {name!r}; use one of {list(REPORTS)}")
    report = REPORTS[name]
    run_date = parse_run_date(run_date)
    input_df = report.read(spark, config, run_date)
    if report.looks_ahead:
        report_df = report.build(input_df, run_date)
    elif report.follows_rules:
        report_df = report.build(input_df, config.rules)
    else:
        report_df = report.build(input_df)
    path = f"{config.run_path('reports', run_date)}/{name}"
    row_count = overwrite_and_count(report_df.drop(*_LABEL_COLUMNS), path)
    log_event("reports", name, run_date, path=path, rows=row_count)
    return row_count
