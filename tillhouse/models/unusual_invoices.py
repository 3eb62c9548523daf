"""Invoice anomaly scores for manual review, relative to each customer's history."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    greatest,
    hour,
    hypot,
    isnotnull,
    lit,
    ln,
    log1p,
    minute,
    sin,
    sqrt,
    struct,
    when,
)

from tillhouse.functions.money import line_value, round_to_cents
from tillhouse.operators.joins import Lookup
from tillhouse.operators.sales import sales
from tillhouse.sources.scratch import materialize, materialize_measured

# Invoice features and the minimum standard deviation assumed for each.
_MIN_SPREADS = {"size": 0.1, "price": 0.1, "time_x": 0.1, "time_y": 0.1, "mix": 0.1}

# Weight of the global prior, as an equivalent number of a customer's invoices.
_PRIOR_INVOICES = 5


def score_invoices(typed_bronze: DataFrame) -> DataFrame:
    """Return an ``anomaly_score``, its components and main reason per invoice and customer.

    Each component is a distance in standard deviations from the customer's other invoices. They
    cover order value, largest deviation from a product's average price, time of day, and share of
    products the customer bought on no other invoice. Short histories are smoothed towards the
    global prior, and guest invoices are compared with the prior alone.
    """
    invoices, global_moments = materialize_measured(
        _build_invoice_features(typed_bronze),
        "invoice-measures",
        **{f"{name}_mean": avg(name) for name in _MIN_SPREADS},
        **{f"{name}_square": avg(col(name) ** 2) for name in _MIN_SPREADS},
    )
    customer_stats = Lookup(
        invoices.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("invoices"),
            *(F.sum(name).alias(f"{name}_mean") for name in _MIN_SPREADS),
            *(F.sum(col(name) ** 2).alias(f"{name}_square") for name in _MIN_SPREADS),
        ),
        "customer_id",
    )

    def estimate_moment(moment: str, current: Column) -> Column:
        leave_one_out_sum = coalesce(col(moment) - current, lit(0.0))
        weight = coalesce(col("invoices") - 1, lit(0)) + _PRIOR_INVOICES
        return (
            leave_one_out_sum + _PRIOR_INVOICES * (global_moments[moment] or 0.0)
        ) / weight

    def compute_z_score(name: str) -> Column:
        value = col(name)
        mean = estimate_moment(f"{name}_mean", value)
        variance = estimate_moment(f"{name}_square", value**2) - mean**2
        return (value - mean) / sqrt(greatest(variance, lit(_MIN_SPREADS[name] ** 2)))

    components = {
        "size": F.abs(compute_z_score("size")),
        "price": greatest(compute_z_score("price"), lit(0.0)),
        "time": hypot(compute_z_score("time_x"), compute_z_score("time_y"))
        / math.sqrt(2),
        "mix": greatest(compute_z_score("mix"), lit(0.0)),
    }
    scores = {name: col(f"{name}_score") for name in components}
    reasons = [
        struct(score.alias("score"), lit(name).alias("name"))
        for name, score in scores.items()
    ]
    return (
        customer_stats.join(invoices, "left")
        .select(
            "invoice_no",
            "customer_id",
            "ordered_at",
            "products",
            "revenue",
            *(
                F.round(score, 4).alias(f"{name}_score")
                for name, score in components.items()
            ),
        )
        .withColumn(
            "anomaly_score",
            F.round(sqrt(sum(score**2 for score in scores.values())), 4),
        )
        .withColumn("main_reason", greatest(*reasons)["name"])
    )


def _build_invoice_features(typed_bronze: DataFrame) -> DataFrame:
    log_price = ln(when(col("unit_price") > 0, col("unit_price")))
    items = materialize(
        sales(typed_bronze)
        .groupBy("invoice_no", "customer_id", "stock_code")
        .agg(
            F.min("invoice_date").alias("ordered_at"),
            F.sum(line_value()).alias("value"),
            avg(log_price).alias("log_price"),
        ),
        "invoice-items",
    )
    mean_log_prices = Lookup(
        items.groupBy("stock_code").agg(avg("log_price").alias("usual_log_price")),
        "stock_code",
    )
    one_off_purchases = (
        items.filter(isnotnull("customer_id"))
        .groupBy("customer_id", "stock_code")
        .agg(count("*").alias("one_off"), F.min("invoice_no").alias("invoice_no"))
        .filter(col("one_off") == 1)
    )
    invoices = (
        mean_log_prices.join(items)
        .unionByName(one_off_purchases, allowMissingColumns=True)
        .groupBy("invoice_no", "customer_id")
        .agg(
            F.min("ordered_at").alias("ordered_at"),
            count("value").alias("products"),
            round_to_cents(F.sum("value")).alias("revenue"),
            F.max(F.abs(col("log_price") - col("usual_log_price"))).alias("price"),
            count("one_off").alias("one_offs"),
        )
    )
    # Encode the time of day cyclically so that 23:59 is close to 00:01.
    angle = (hour("ordered_at") + minute("ordered_at") / 60) * (2 * math.pi / 24)
    return invoices.withColumns(
        {
            "size": log1p("revenue"),
            "price": coalesce("price", lit(0.0)),
            "time_x": cos(angle),
            "time_y": sin(angle),
            "mix": when(isnotnull("customer_id"), col("one_offs") / col("products")),
        }
    )
