"""Predict customer churn and future spend.

Both models train on a snapshot taken one horizon before the cutoff: features are computed as of
that date, and labels come from purchases between that date and the cutoff.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    exp,
    explode,
    expm1,
    greatest,
    isnotnull,
    isnull,
    lit,
    ln,
    log1p,
    when,
)

from tillhouse.functions.dates import sale_day
from tillhouse.functions.money import line_value, round_to_cents
from tillhouse.operators.sales import filter_customer_sales
from tillhouse.sources.scratch import materialize

# Added to a customer's active span so one or two early orders do not inflate the visit rate.
_PRIOR_DAYS = 60


def churn(silver: DataFrame, cutoff: date, days: int = 90) -> DataFrame:
    """Predict each customer's probability of making no purchase in the ``days`` from the cutoff."""
    train_df, scoring_df = _build_train_and_scoring_sets(silver, cutoff, days)
    return scoring_df.select(
        "customer_id",
        F.round(1 - _predict_purchase_probability(train_df), 9).alias(
            "churn_probability"
        ),
        isnull("later_value").alias("churned"),
    )


def customer_value(silver: DataFrame, cutoff: date, days: int = 90) -> DataFrame:
    """Predict each customer's spend in the ``days`` from the cutoff.

    Uses a two-part model: E[ln(1 + spend)] = P(purchase) * E[ln(1 + spend) | purchase].
    """
    train_df, scoring_df = _build_train_and_scoring_sets(silver, cutoff, days)
    buyers = train_df.filter(isnotnull("later_value"))
    log_spend = greatest(
        _fit_glm(buyers, log1p("later_value"), "gaussian", 0.0), lit(0.0)
    )
    return scoring_df.select(
        "customer_id",
        round_to_cents(
            expm1(_predict_purchase_probability(train_df) * log_spend)
        ).alias("predicted_value"),
        round_to_cents(coalesce("later_value", lit(0.0))).alias("actual_value"),
    )


def _build_train_and_scoring_sets(
    silver: DataFrame, cutoff: date, days: int
) -> tuple[DataFrame, DataFrame]:
    """Build the training set as of ``days`` before the cutoff and the scoring set as of the cutoff.

    Each row holds a customer's features (``habits``) and target (``later_value``).
    """
    age, value = col("age"), col("value")

    def when_historical(expr: Column) -> Column:
        return when(age > 0, expr)

    customer_stats = (
        filter_customer_sales(silver)
        .groupBy("customer_id", datediff(lit(cutoff), sale_day()).alias("age"))
        .agg(F.sum(line_value()).alias("value"))
        .withColumn("rewound", explode(lit([0, days])))
        .withColumn("age", age - col("rewound"))
        .groupBy("customer_id", (col("rewound") > 0).alias("for_training"))
        .agg(
            count(when_historical(age)).alias("visits"),
            F.min(when_historical(age)).alias("recency"),
            F.max(when_historical(age)).alias("tenure"),
            F.sum(when_historical(exp(-age / days))).alias("recent_visits"),
            F.sum(when_historical(value)).alias("spent"),
            F.sum(when(age.between(1 - days, 0), value)).alias("later_value"),
        )
        .filter(col("visits") > 0)
    )
    visit_rate = col("visits") / (col("tenure") - col("recency") + _PRIOR_DAYS)
    visits_missed = col("recency") * visit_rate
    features = array(
        log1p("recency"),
        ln(visit_rate),
        log1p(visits_missed),
        log1p("recent_visits"),
        log1p(col("spent") / col("visits")),
    )
    examples = customer_stats.select(
        "customer_id", "for_training", features.alias("habits"), "later_value"
    )
    examples = materialize(examples, "customer-examples")
    return examples.filter("for_training"), examples.filter(~col("for_training"))


def _predict_purchase_probability(train_df: DataFrame) -> Column:
    return _fit_glm(train_df, isnotnull("later_value").cast("double"), "binomial", 0.5)


def _fit_glm(train_df: DataFrame, label: Column, family: str, default: float) -> Column:
    """Fit a GLM of ``label`` on the ``habits`` features and return the prediction expression.

    If the label is constant, predict that value. If the training set is empty, predict ``default``.
    """
    labelled = train_df.select(array_to_vector(col("habits")), label).toDF(
        "features", "label"
    )
    n_rows, min_label, max_label = labelled.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return lit(min_label if n_rows else default)
    model = GeneralizedLinearRegression(
        family=family, regParam=1 / n_rows, tol=1e-3
    ).fit(labelled)
    terms = (
        col("habits")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    )
    linear_predictor = sum(terms, lit(model.intercept))
    return (
        1 / (1 + exp(-linear_predictor)) if family == "binomial" else linear_predictor
    )
