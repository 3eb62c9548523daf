"""Predict which purchases will be returned, using customer and product return rates."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    isnotnull,
    least,
    lit,
    when,
)

from tillhouse.functions.dates import sale_day
from tillhouse.operators.joins import Lookup
from tillhouse.operators.sales import is_return, is_sale, filter_sales_and_returns
from tillhouse.sources.scratch import materialize


def score_purchases(typed_bronze: DataFrame, cutoff: date, days: int = 30) -> DataFrame:
    """Score purchases in the ``days`` from the cutoff by probability of return within ``days``.

    The customer's and the product's historical return rates each adjust the baseline odds. Each
    rate is shrunk toward the base rate by an empirical Bayes prior, whose strength is estimated
    from the variance between rates.
    """
    purchases = materialize(_label_purchases(typed_bronze, cutoff, days), "purchases")
    day = col("day")
    returned_before_cutoff = coalesce(col("returned_on") < 0, lit(False))
    # Purchases just before the cutoff are censored: only part of their return window has elapsed.
    exposure = when(returned_before_cutoff, 1.0).otherwise(least(-day / days, lit(1.0)))

    scoring_df, rates = purchases.filter(day >= 0), []
    for key in ("customer_id", "stock_code"):
        returns_col = f"{key}_returns"
        exposure_col = f"{key}_exposure"
        return_stats = Lookup(
            purchases.filter(day < 0)
            .groupBy(key)
            .agg(
                count_if(returned_before_cutoff).alias(returns_col),
                F.sum(exposure).alias(exposure_col),
            ),
            key,
        )
        base_rate, prior_weight = _estimate_beta_prior(
            return_stats.table, col(returns_col), col(exposure_col)
        )
        scoring_df = return_stats.join(scoring_df, "left").fillna(
            0, [returns_col, exposure_col]
        )
        rates.append(
            (col(returns_col) + prior_weight * base_rate)
            / (col(exposure_col) + prior_weight)
        )

    odds = _odds(rates[0]) * _odds(rates[1]) / _odds(base_rate)
    return scoring_df.select(
        "customer_id",
        "stock_code",
        date_add(lit(cutoff), day).alias("sale_date"),
        F.round(odds / (1 + odds), 9).alias("return_probability"),
        isnotnull("returned_on").alias("returned"),
    )


def score_recent_purchases(
    typed_bronze: DataFrame, today: date, days: int = 30
) -> DataFrame:
    """Predict return probabilities for purchases still within the return window."""
    return score_purchases(typed_bronze, today - timedelta(days=days - 1), days)


def _label_purchases(typed_bronze: DataFrame, cutoff: date, days: int) -> DataFrame:
    """Label each customer, product and sale ``day`` with ``returned_on`` if returned within ``days``.

    Days are relative to the cutoff. Lines are aggregated first, so each window partition has one
    row per day regardless of the line count.
    """
    latest_first = Window.partitionBy("customer_id", "stock_code").orderBy(desc("day"))
    next_return = F.min(when(col("has_return"), col("day"))).over(latest_first)
    return (
        filter_sales_and_returns(typed_bronze)
        .filter(isnotnull("customer_id"))
        .groupBy(
            "customer_id", "stock_code", datediff(sale_day(), lit(cutoff)).alias("day")
        )
        .agg(
            bool_or(is_sale()).alias("has_sale"),
            bool_or(is_return()).alias("has_return"),
        )
        .withColumn("returned_on", when(next_return <= col("day") + days, next_return))
        .filter(col("has_sale") & (col("day") < days))
        .drop("has_sale", "has_return")
    )


def _estimate_beta_prior(
    return_stats: DataFrame, returns: Column, exposure: Column
) -> tuple[float, float]:
    """Estimate the prior mean and weight (a pseudo-count of purchases) by the method of moments."""
    sums = return_stats.agg(
        count("*"), F.sum(returns), F.sum(exposure), F.sum(returns**2 / exposure)
    )
    n_groups, total_returns, total_exposure, sum_squares = (
        total or 0 for total in sums.first()
    )
    base_rate = (total_returns + 1) / (total_exposure + 2)
    chi_squared = (
        sum_squares - 2 * base_rate * total_returns + base_rate**2 * total_exposure
    ) / (base_rate * (1 - base_rate))
    correlation = (chi_squared - n_groups) / max(total_exposure - n_groups, 1)
    return base_rate, 1 / min(max(correlation, 0.001), 0.5) - 1


def _odds(probability: Column | float) -> Column | float:
    return probability / (1 - probability)
