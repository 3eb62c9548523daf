"""Business reporting queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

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
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_table, run_dates


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice with its size, value and a customer consistency flag."""
    return invoices.invoice_totals(read_table(spark, data_dir, "silver_lines"))


def rebooked_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders with different invoice numbers, which line deduplication misses."""
    return invoices.rebooked(read_table(spark, data_dir, "silver_lines"))


def amended_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders rebooked within a day with one line added, removed or replaced."""
    return invoices.amended(read_table(spark, data_dir, "silver_lines"))


def revenue_by_month_and_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers by month and country, with totals and growth."""
    return revenue.monthly_report(read_table(spark, data_dir, "silver_lines"))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month revenue change into volume, price and assortment effects."""
    return revenue.monthly_bridge(read_table(spark, data_dir, "silver_lines"))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per country, with trailing and month-to-date totals."""
    return revenue.daily_trend(read_table(spark, data_dir, "silver_lines"))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily revenue anomalies per country against a recent same-weekday baseline."""
    return revenue.unusual_days(read_table(spark, data_dir, "silver_lines"))


def trading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by weekday and hour, with the peak date for each."""
    return revenue.weekly_rhythm(read_table(spark, data_dir, "silver_lines"))


def country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spelling variants that fragment the country mart to canonical country names."""
    return countries.country_dimension(read_table(spark, data_dir, "silver_lines"))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's shipping country history as validity periods."""
    return countries.customer_countries(read_table(spark, data_dir, "silver_lines"))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each country and month."""
    return products.bestsellers(read_table(spark, data_dir, "silver_lines"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A (first 80% of revenue), B (next 15%) or C (the rest)."""
    return products.abc_classes(read_table(spark, data_dir, "silver_lines"))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with its canonical name."""
    return products.product_dimension(read_table(spark, data_dir, "silver_lines"))


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that refer to the same product across code or name changes."""
    return products.code_families(read_table(spark, data_dir, "silver_lines"))


def product_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected stock-outs: periods in which a product had expected demand but no sales."""
    return products.sales_gaps(read_table(spark, data_dir, "silver_lines"))


def product_demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's weekly demand as smooth, erratic, intermittent or lumpy."""
    return products.demand_patterns(read_table(spark, data_dir, "silver_lines"))


def product_discount_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue lost to sales below list price, per product and month."""
    return prices.discount_costs(read_table(spark, data_dir, "silver_lines"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity periods."""
    return prices.price_periods(read_table(spark, data_dir, "silver_lines"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with an outlier price for the product, such as a misplaced decimal point."""
    return prices.price_outliers(read_table(spark, data_dir, "silver_lines"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product."""
    return prices.elasticities(read_table(spark, data_dir, "silver_lines"))


def product_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue net of returns and its return rate."""
    return returns.net_revenue(read_table(spark, data_dir, "bronze_typed"))


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to the customer's latest prior purchase of the product."""
    return returns.match_returns(read_table(spark, data_dir, "bronze_typed"))


def returns_allocated_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate returned units to sale lines in FIFO order."""
    return returns.allocate_returns(read_table(spark, data_dir, "bronze_typed"))


def write_off_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock write-offs by month, product and remark, valued at the median price."""
    return returns.write_offs(read_table(spark, data_dir, "bronze_typed"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every known customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(read_table(spark, data_dir, "silver_lines"))


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer migration between RFM segments over the last 90 days."""
    return customers.segment_migration(read_table(spark, data_dir, "silver_lines"))


def customer_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly customers and revenue into new, retained, reactivated and lapsed."""
    return customers.monthly_flows(read_table(spark, data_dir, "silver_lines"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative spend for each monthly acquisition cohort."""
    return customers.cohort_retention(read_table(spark, data_dir, "silver_lines"))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers over the trailing day, week, month and quarter for every date."""
    return customers.rolling_active(read_table(spark, data_dir, "silver_lines"))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase intervals for repeat customers and flag those who are overdue."""
    return customers.purchase_intervals(read_table(spark, data_dir, "silver_lines"))


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-to-second-purchase curve for each quarterly acquisition cohort."""
    return customers.repeat_purchase_curve(read_table(spark, data_dir, "silver_lines"))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly revenue concentration among the largest customers."""
    return customers.revenue_concentration(read_table(spark, data_dir, "silver_lines"))


def customer_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of known customers with their full history."""
    return customers.panel_sample(read_table(spark, data_dir, "silver_lines"))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift."""
    return baskets.pair_rules(read_table(spark, data_dir, "silver_lines"))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product sets of any size that are frequently ordered together."""
    return baskets.bundles(read_table(spark, data_dir, "silver_lines"))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph."""
    return baskets.centrality(read_table(spark, data_dir, "silver_lines"))


def approx_country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time country mart with approximate order and customer counts."""
    return sketches.country_estimates(read_table(spark, data_dir, "silver_lines"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value."""
    return sketches.order_value_quantiles(read_table(spark, data_dir, "silver_lines"))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy-hitter products by approximate share of sale lines."""
    return sketches.frequent_products(read_table(spark, data_dir, "silver_lines"))


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's distinct customers per quarter and overall from stored sketches."""
    silver = read_table(spark, data_dir, "silver_lines")
    sketch_path = new_scratch_path(spark, "reach")
    sketches.write_reach_sketches(silver, sketch_path, run_dates(silver))
    return sketches.estimate_customer_reach(spark, sketch_path)
