"""Segmentation, retention and activity analytics for known customers.

Sales are aggregated per customer and day or month before any window function is applied. This
limits skew, since a customer's window partition has at most one row per calendar period.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    median,
    nullif,
    pmod,
    product,
    row_number,
    sequence,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions.dates import calendar_months_between, sale_day, sale_month
from tillhouse.functions.money import (
    to_integer_cents,
    line_value,
    revenue,
    round_to_cents,
)
from tillhouse.functions.parsing import to_identifier
from tillhouse.operators.running import with_running_totals
from tillhouse.operators.sales import filter_customer_sales
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import latest_run_date


def lifetime_measures(silver: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value per customer as of the latest run date."""
    totals_df = (
        filter_customer_sales(silver)
        .groupBy("customer_id")
        .agg(
            F.max(sale_day()).alias("last_day"),
            count_distinct("invoice_no").alias("frequency_orders"),
            revenue().alias("monetary_value"),
        )
    )
    recency = datediff(_max_subquery(silver, "ingest_date"), "last_day").alias(
        "recency_days"
    )
    return totals_df.select(
        "customer_id", recency, "frequency_orders", "monetary_value"
    )


def rfm_scores(silver: DataFrame, levels: int = 5) -> DataFrame:
    """Score each RFM measure from 1 to ``levels`` by the share of customers ranked strictly lower.

    Ranking distinct values instead of customers gives the exact threshold for each score. The
    thresholds are few enough to collect and apply to every customer without a join.
    """
    customers_df = materialize(lifetime_measures(silver), "customer-measures")
    ranking_exprs = {
        "r_score": -col("recency_days").cast("double"),
        "f_score": col("frequency_orders").cast("double"),
        "m_score": col("monetary_value"),
    }
    histogram_df = (
        customers_df.withColumns(ranking_exprs)
        .unpivot([], list(ranking_exprs), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    bucket = expr(f"{levels} * customers_before div customers_total")
    thresholds = (
        with_running_totals(
            histogram_df, ["measure"], ["merit"], customers=col("count")
        )
        .groupBy("measure", (bucket + 1).alias("score"))
        .agg(F.min("merit").alias("starts_at"))
        .collect()
    )

    def build_score(measure: str) -> Column:
        measure_thresholds = sorted(
            (row for row in thresholds if row.measure == measure),
            key=lambda row: -row.score,
        )
        cases = [
            when(ranking_exprs[measure] >= row.starts_at, row.score)
            for row in measure_thresholds
        ]
        return coalesce(*cases, lit(1))

    scored_df = customers_df.withColumns(
        {measure: build_score(measure) for measure in ranking_exprs}
    )
    return scored_df.withColumn("segment", concat_ws("", *ranking_exprs))


def segment_migration(silver: DataFrame, days: int = 90) -> DataFrame:
    """Summarize loyalty segment transitions over the ``days`` days up to the latest run date.

    A customer is recent if ``r_score >= 3`` and frequent if ``f_score >= 4``.
    """
    is_recent = col("r_score") >= 3
    is_frequent = col("f_score") >= 4
    segment = (
        when(is_recent & is_frequent, "loyal")
        .when(is_recent, "occasional")
        .when(is_frequent, "at_risk")
        .otherwise("dormant")
    )
    cutoff_date = (latest_run_date(silver) or date.today()) - timedelta(days=days)
    previous_df = rfm_scores(silver.filter(col("ingest_date") <= cutoff_date)).select(
        "customer_id",
        segment.alias("from_segment"),
        col("monetary_value").alias("spent_before"),
    )
    current_df = rfm_scores(silver).select(
        "customer_id", segment.alias("to_segment"), "monetary_value"
    )
    revenue_since = round_to_cents(F.sum(col("monetary_value") - col("spent_before")))
    from_segment_size = F.sum("customers").over(Window.partitionBy("from_segment"))
    return (
        current_df.join(previous_df, "customer_id", "left")
        .fillna({"from_segment": "new", "spent_before": 0.0})
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customers"), revenue_since.alias("revenue_since"))
        .withColumn("share", col("customers") / from_segment_size)
    )


def monthly_flows(silver: DataFrame) -> DataFrame:
    """Compute monthly counts and revenue for new, retained, reactivated and lapsed customers."""
    window = Window.partitionBy("customer_id").orderBy("month")
    previous_month = lag("month").over(window)
    next_month = lead("month").over(window)
    status = (
        when(previous_month.isNull(), "new")
        .when(previous_month == add_months("month", -1), "retained")
        .otherwise("reactivated")
    )
    lapses_next_month = ~next_month.eqNullSafe(add_months("month", 1))
    active_df = materialize(
        _aggregate_monthly_spend(silver)
        .withColumns({"status": status, "lapses": lapses_next_month})
        .groupBy(col("month").alias("sale_month"), "status")
        .agg(
            count("*").alias("customers"),
            round_to_cents(F.sum("value")).alias("revenue"),
            count_if("lapses").alias("lapsing"),
        ),
        "monthly-buyers",
    )
    lapsed_df = (
        active_df.filter(col("lapsing") > 0)
        .filter(col("sale_month") < _max_subquery(active_df, "sale_month"))
        .groupBy(add_months("sale_month", 1).alias("sale_month"))
        .agg(F.sum("lapsing").alias("customers"))
        .withColumns({"status": lit("lapsed"), "revenue": lit(0.0)})
    )
    return active_df.drop("lapsing").unionByName(lapsed_df)


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute monthly retention by first-order cohort, through the last month with sales."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    active_df = materialize(
        _aggregate_monthly_spend(silver)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month")
        .agg(
            count("*").alias("active_customers"),
            round_to_cents(F.sum("value")).alias("revenue"),
        )
        .withColumn("months_since", calendar_months_between("month", "cohort_month")),
        "cohort-months",
    )
    month_spine_df = (
        active_df.filter(col("months_since") == 0)
        .withColumn(
            "age",
            calendar_months_between(_max_subquery(active_df, "month"), "cohort_month"),
        )
        .select(
            "cohort_month",
            explode(sequence(lit(0), "age")).alias("months_since"),
            col("active_customers").alias("cohort_size"),
        )
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = col("cohort_size")
    return (
        month_spine_df.join(active_df, ["cohort_month", "months_since"], "left")
        .fillna(0, ["active_customers", "revenue"])
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "revenue",
            (F.sum("revenue").over(cumulative_window) / cohort_size).alias(
                "value_per_customer"
            ),
        )
    )


def rolling_active(
    silver: DataFrame, periods: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Compute exact daily counts of active customers over each trailing period.

    On any day, a customer is counted only through their most recent purchase. Each purchase day
    covers the days until the next one, so sums can replace distinct counts.
    """
    next_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    days_covered = least(datediff(next_day, "day"), lit(max(periods)))
    visits_df = materialize(
        _get_customer_purchase_days(silver)
        .withColumn("days", days_covered)
        .groupBy("day", "days")
        .count(),
        "visits",
    )
    age = col("age")
    active_df = (
        visits_df.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("day", age).alias("date"))
        .agg(
            *(F.sum(when(age < n, col("count"))).alias(f"active_{n}d") for n in periods)
        )
    )
    date_range_df = visits_df.agg(sequence(F.min("day"), F.max("day")).alias("dates"))
    return (
        date_range_df.select(explode("dates").alias("date"))
        .join(active_df, "date", "left")
        .fillna(0)
    )


def purchase_intervals(silver: DataFrame) -> DataFrame:
    """Summarize the gaps between purchase days for each repeat customer.

    A customer is overdue if inactive for more than twice their median gap.
    """
    previous_day = lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return (
        _get_customer_purchase_days(silver)
        .withColumn("gap", datediff("day", previous_day))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.max("day").alias("last_day"),
        )
        .filter(col("purchase_days") > 1)
        .withColumn(
            "recency_days", datediff(_max_subquery(silver, "ingest_date"), "last_day")
        )
        .withColumn("overdue", col("recency_days") > 2 * col("median_gap"))
        .drop("last_day")
    )


def repeat_purchase_curve(silver: DataFrame) -> DataFrame:
    """Estimate the share of each quarter's new customers who buy again within ``days`` days.

    Uses the Kaplan-Meier estimator. Customers without a repeat purchase are right-censored at
    the end of the observation period, so recent cohorts are comparable with older ones.
    """
    visit_number = row_number().over(Window.partitionBy("customer_id").orderBy("day"))
    observed_until = greatest(_max_subquery(silver, "ingest_date"), "first_day")
    durations_df = (
        _get_customer_purchase_days(silver)
        .withColumn("visit", visit_number)
        .filter(col("visit") <= 2)
        .groupBy("customer_id")
        .agg(
            F.min("day").alias("first_day"),
            nullif(F.max("day"), F.min("day")).alias("second"),
        )
        .groupBy(
            trunc("first_day", "quarter").alias("cohort_quarter"),
            datediff(coalesce("second", observed_until), "first_day").alias("days"),
        )
        .agg(count("*").alias("customers"), count("second").alias("came_back"))
    )
    cohort_window = Window.partitionBy("cohort_quarter")
    survival_factor = 1 - col("came_back") / col("waiting")
    return (
        durations_df.withColumn(
            "waiting", F.sum("customers").over(cohort_window.orderBy(desc("days")))
        )
        .filter(col("came_back") > 0)
        .select("cohort_quarter", "days", "waiting", "came_back")
        .withColumn(
            "repeat_share",
            1 - product(survival_factor).over(cohort_window.orderBy("days")),
        )
    )


def revenue_concentration(silver: DataFrame, core_percent: int = 80) -> DataFrame:
    """Measure monthly revenue concentration among known customers.

    ``core_customers`` is the smallest number of customers who account for ``core_percent``
    percent of revenue. ``gini`` is 0 when all spend the same and approaches 1 when one customer
    accounts for all revenue. Ranking is distributed, so no task has to hold an entire month.
    """
    cents = col("cents")
    rank = col("customers_before") + 1
    customer_count = count("*")
    spend_df = _aggregate_monthly_spend(silver).select(
        "month",
        "customer_id",
        to_integer_cents(round_to_cents(col("value"))).alias("cents"),
    )
    order_by = [cents.desc(), "customer_id"]
    ranked_df = with_running_totals(
        spend_df, ["month"], order_by, cents=cents, customers=lit(1)
    )
    total_cents = F.sum(cents).cast("double")

    def divide_by_total(amount: Column) -> Column:
        return try_divide(amount.cast("double"), total_cents)

    in_top_decile = col("customers_before") * 10 < col("customers_total")
    in_core = col("cents_before") * 100 < col("cents_total") * core_percent
    weighted_mean_rank = divide_by_total(F.sum(rank * cents.cast("double")))
    return ranked_df.groupBy(col("month").alias("sale_month")).agg(
        customer_count.alias("customers"),
        (total_cents / 100).alias("revenue"),
        divide_by_total(F.max(cents)).alias("largest_share"),
        divide_by_total(F.sum(when(in_top_decile, cents))).alias("top_tenth_share"),
        count_if(in_core).alias("core_customers"),
        ((customer_count + 1 - 2 * weighted_mean_rank) / customer_count).alias("gini"),
    )


def panel_sample(silver: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for a deterministic sample of known customers, by hash of the ID string."""
    customer_id = to_identifier(
        col("customer_id"), silver.schema["customer_id"].dataType
    )
    scaled_hash = pmod(xxhash64(lit(seed), customer_id), lit(1_000_000)) / 1_000_000
    return silver.filter(isnotnull("customer_id") & (scaled_hash < fraction))


def _get_customer_purchase_days(silver: DataFrame) -> DataFrame:
    return (
        filter_customer_sales(silver)
        .select("customer_id", sale_day().alias("day"))
        .distinct()
    )


def _aggregate_monthly_spend(silver: DataFrame) -> DataFrame:
    by_customer_month = filter_customer_sales(silver).groupBy(
        "customer_id", sale_month().alias("month")
    )
    return by_customer_month.agg(F.sum(line_value()).alias("value"))


def _max_subquery(df: DataFrame, column: str) -> Column:
    return df.select(F.max(column)).scalar()
