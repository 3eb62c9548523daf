"""Model tests covering holdout evaluation, baseline comparisons and future data leakage."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from tests.building import create_df, line
from tests.comparing import assert_matches_sql, assert_same_rows
from tillhouse.catalogue import QUERIES
from tillhouse.models import (
    categories,
    queries,
    segments,
    unusual_invoices,
)
from tillhouse.schema import REQUIRED_COLUMNS
from tillhouse.sources.sql_files import load_sql
from tillhouse.sources.tables import read_table


def held_out(
    data_dir: str, holdout_days: int, table: str = "silver_lines"
) -> pd.DataFrame:
    """Load the table and add ``day``, each line's offset from the start of the holdout period."""
    lines = pd.read_parquet(
        f"{data_dir}/{table}.parquet", dtype_backend="numpy_nullable"
    )
    cutoff = pd.Timestamp(lines.ingest_date.max()) - pd.Timedelta(days=holdout_days)
    return lines.assign(day=(lines.invoice_date - cutoff).dt.days)


def load_holdout_sales(data_dir: str, holdout_days: int) -> pd.DataFrame:
    lines = held_out(data_dir, holdout_days).dropna(
        subset=[*REQUIRED_COLUMNS, "quantity", "unit_price"]
    )
    sales = lines[(lines.quantity > 0) & (lines.unit_price >= 0)]
    return sales.assign(value=sales.quantity * sales.unit_price)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_churn_prediction_ranks_churned_customers_first(spark, sample_dir):
    sales = load_holdout_sales(sample_dir, 90).dropna(subset="customer_id")
    predictions = queries.churn_prediction(spark, sample_dir).toPandas()
    existing_ids = set(sales[sales.day < 0].customer_id)
    retained_ids = set(sales[sales.day.between(0, 89)].customer_id)
    assert sorted(predictions.customer_id) == sorted(existing_ids)
    assert (
        set(predictions[predictions.churned].customer_id) == existing_ids - retained_ids
    )
    assert compute_roc_auc(predictions.churn_probability, predictions.churned) > 0.8


def test_customer_value_forecast_beats_mean_and_naive_baselines(spark, sample_dir):
    sales = load_holdout_sales(sample_dir, 90)
    predictions = (
        queries.customer_value_forecast(spark, sample_dir)
        .toPandas()
        .set_index("customer_id")
    )

    def sum_spend(start_day: int, end_day: int) -> np.ndarray:
        totals = (
            sales[sales.day.between(start_day, end_day)]
            .groupby("customer_id")
            .value.sum()
        )
        return totals.reindex(predictions.index).fillna(0).to_numpy(float)

    assert predictions.actual_value.to_numpy() == pytest.approx(
        sum_spend(0, 89), abs=0.005
    )
    log_actual = np.log1p(predictions.actual_value)
    msle = ((np.log1p(predictions.predicted_value) - log_actual) ** 2).mean()
    assert msle < 0.8 * min(
        log_actual.var(), ((np.log1p(sum_spend(-90, -1)) - log_actual) ** 2).mean()
    )


@pytest.mark.parametrize(
    ("name", "key", "amount", "days"),
    [
        ("country_revenue_forecast", "country", "value", 1),
        ("product_demand_forecast", "stock_code", "quantity", 7),
    ],
)
def test_forecasts_beat_naive_last_week_baseline(
    spark, sample_dir, name, key, amount, days
):
    sales = load_holdout_sales(sample_dir, 28)
    steps = range(-7 // days, 28 // days)
    keys = sorted(set(sales[sales.day < 0][key]))
    series = sales.groupby([key, sales.day // days])[amount].sum().unstack()
    series = series.reindex(index=keys, columns=steps).fillna(0).to_numpy(float)
    last_week, actual = np.hsplit(series, [7 // days])

    rows = sorted(QUERIES[name](spark, sample_dir).collect())
    forecast, reported_actual = (
        np.reshape([row[n] for row in rows], actual.shape) for n in (2, 3)
    )
    assert reported_actual == pytest.approx(actual, abs=0.005)
    baseline_error = min(actual.sum(), np.abs(np.tile(last_week, 4) - actual).sum())
    assert np.abs(forecast - actual).sum() < 0.9 * baseline_error


def test_return_risk_ranks_returned_purchases_first(spark, sample_dir):
    lines = held_out(sample_dir, 60, "bronze_typed")
    lines = lines.dropna(
        subset=["invoice_no", "stock_code", "day", "customer_id", "quantity"]
    )

    def get_event_keys(pdf: pd.DataFrame) -> set:
        return set(
            zip(pdf.customer_id, pdf.stock_code, pdf.invoice_date.dt.date, strict=True)
        )

    refunds = get_event_keys(
        lines[(lines.quantity < 0) & lines.invoice_no.str.startswith("C")]
    )
    return_window = [timedelta(days) for days in range(31)]
    expected = [
        (
            int(customer),
            code,
            day,
            any((customer, code, day + delay) in refunds for delay in return_window),
        )
        for customer, code, day in get_event_keys(
            lines[(lines.quantity > 0) & lines.day.between(0, 29)]
        )
    ]
    risk_df = queries.return_risk(spark, sample_dir)
    assert_same_rows(risk_df.drop("return_probability").collect(), expected)
    predictions = risk_df.toPandas()
    assert compute_roc_auc(predictions.return_probability, predictions.returned) > 0.65


def test_cluster_inertia_is_close_to_best_of_kmeans_restarts(spark, sample_dir):
    clusters_df = queries.rfm_clusters(spark, sample_dir)
    measures_sql = load_sql("analytics", "lifetime_measures")
    assert_matches_sql(clusters_df.drop("cluster"), measures_sql, sample_dir)
    clusters = clusters_df.toPandas()
    features = np.column_stack(
        [
            clusters.recency_days,
            np.log(clusters.frequency_orders),
            np.log1p(clusters.monetary_value),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_sq_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(
            features, 5, replace=False
        )
        labels = (
            ((features[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(40):
            labels = compute_sq_distances(labels).argmin(axis=1)
        return compute_sq_distances(labels).min(axis=1).sum()

    sq_distances = compute_sq_distances(clusters.cluster.to_numpy())
    assert set(clusters.cluster) == set(range(5))
    assert (sq_distances.argmin(axis=1) == clusters.cluster).mean() > 0.97
    assert sq_distances[clusters.index, clusters.cluster].sum() < 1.05 * min(
        map(compute_kmeans_inertia, range(30))
    )


@pytest.mark.parametrize("kinds", [1, 2])
def test_customers_with_identical_features_share_a_cluster(spark, kinds):
    rows = [line(customer_id=n, quantity=1 + n % kinds) for n in range(12)]
    clusters_df = segments.cluster_customers(create_df(spark, "silver_lines", rows))
    assert clusters_df.count() == 12
    assert clusters_df.select("monetary_value", "cluster").distinct().count() == kinds


@pytest.mark.parametrize("loyal_to", [0, 1])
def test_category_keyword_is_inferred_from_customer_purchases(spark, loyal_to):
    rng = Random(0)
    vocabulary = (["WOOL", "SILK", "CORD", "FELT"], ["HAT", "SCARF", "BELT", "VEST"])
    rows = [
        line(stock_code="FEE", description="Delivery"),
        line(stock_code="X", description=None),
    ]
    for customer in range(80):
        for _ in range(4):
            words = [rng.choice(choices) for choices in vocabulary]
            words[loyal_to] = vocabulary[loyal_to][customer % 4]
            name = " ".join(words)
            rows.append(
                line(customer_id=customer, stock_code=name, description=name.lower())
            )
    actual = categories.discover_categories(
        create_df(spark, "silver_lines", rows)
    ).collect()
    assert len(actual) == 18
    for row in actual:
        words = row.stock_code.split()
        assert row.category == (
            words[loyal_to] if len(words) == 2 else categories.UNCATEGORIZED
        )
    assert sum(
        {row.category: row.category_revenue for row in actual}.values()
    ) == 7.5 * len(rows)


def test_injected_anomalies_get_the_highest_scores(spark):
    def make_invoice(
        invoice_no: str, customer: int, codes: str = "ABC", hour: int = 10, **overrides
    ) -> list:
        defaults = {
            "quantity": 2 * customer,
            "invoice_date": datetime(2025, 2, 14, hour),
        }
        header = (
            {"invoice_no": invoice_no, "customer_id": customer} | defaults | overrides
        )
        return [line(stock_code=code, **header) for code in codes]

    rows = [
        row
        for n in range(200)
        for row in make_invoice(str(n), 1 + n % 10, hour=9 + n % 3)
    ]
    rows += make_invoice("size", 1, quantity=300) + make_invoice("time", 2, hour=22)
    rows += make_invoice("mix", 3, codes="XYZ") + make_invoice(
        "guest", 5, customer_id=None
    )
    rows += make_invoice("price", 4, codes="AB") + make_invoice(
        "price", 4, codes="C", unit_price=0.025
    )
    scored_df = unusual_invoices.score_invoices(create_df(spark, "bronze_typed", rows))
    ranked = scored_df.orderBy(desc("anomaly_score")).collect()
    assert len(ranked) == 205
    assert all(row.invoice_no == row.main_reason for row in ranked[:4])


def test_two_dense_groups_of_distinct_customers_yield_five_clusters(spark):
    prices = [base + cents / 100 for base in (1000, 9000) for cents in range(150)]
    rows = [
        line(customer_id=n, quantity=1, unit_price=price)
        for n, price in enumerate(prices)
    ]
    actual = segments.cluster_customers(
        create_df(spark, "silver_lines", rows)
    ).collect()
    assert {row.cluster for row in actual} == set(range(5))


def test_category_discovery_ignores_blank_descriptions(spark):
    rows = [line(description=" ")] * 3 + [
        line(),
        line(stock_code="K2", description="WOOL HAT"),
    ]
    actual = categories.discover_categories(
        create_df(spark, "silver_lines", rows)
    ).collect()
    assert [row.category for row in actual] == ["HAT", "HAT"]
