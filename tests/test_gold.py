"""Tests for the gold-layer marts and their layout."""

import math
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from tests.building import DAY_1, DAY_2, create_df, line
from tests.comparing import assert_same_rows
from tillhouse.operators.marts import compute_rfm_snapshot, top_products
from tillhouse.plans import backfill_gold, queries, read_silver, refresh_gold, run_star
from tillhouse.plans.star import StarSchema
from tillhouse.sources.layers import import_layer


def test_rfm_snapshot_for_given_date_requires_only_five_columns(spark):
    rows = [
        ("10", "a", "2011-11-20 08:00:00", 1, 6.0),
        ("11", "a", "2011-12-02 23:59:00", 2, 1.5),
        ("12", "b", "2011-12-03 00:00:00", 4, 0.5),
    ]
    columns = ["InvoiceNo", "CustomerID", "InvoiceDate", "Quantity", "UnitPrice"]
    lines_df = spark.createDataFrame(rows, columns)
    rfm_df = compute_rfm_snapshot(lines_df, "2011-12-10").drop(
        "snapshot_date", "last_order_date"
    )
    assert sorted(rfm_df.collect()) == [("a", 8, 2, 9.0), ("b", 7, 1, 2.0)]


def test_surrogate_keys_are_stable_across_reloads_and_id_type_change(spark, lake):
    import_layer(create_df(spark, "silver_lines", [line()]), lake, "silver")
    run_star(spark, lake, DAY_1)
    day_2_df = create_df(
        spark, "silver_lines", [line(customer_id=n, ingest_date=DAY_2) for n in (3, 7)]
    )
    import_layer(
        day_2_df.withColumn("customer_id", day_2_df.customer_id.cast("string")),
        lake,
        "silver",
    )
    for _ in range(2):
        run_star(spark, lake, DAY_2)
    star = StarSchema(
        spark, f"{lake.layer_path('history')}/star", read_silver(spark, lake).schema
    )
    keys = star.read().select("customer_key", "customer_id").collect()
    assert sorted(keys) == [(1, "7"), (1, "7"), (2, "3")]


def test_top_products_counts_distinct_customers_without_shuffling_by_id(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("tillhouse.operators.marts.LINES_PER_SET", 4, raising=False)
    customer_ids = lit([None, 0.0, -0.0, math.nan, *map(float, range(1, 9))] * 2)
    lines_df = create_df(spark, "silver_lines", [line(), line(stock_code=None)])
    products_df = top_products(
        lines_df.withColumn("customer_id", explode(customer_ids))
    )
    expected = [(DAY_1, code, "FELT HAT", 180.0, 72, 10) for code in ("K1", None)]
    assert_same_rows(products_df.collect(), expected)
    products_df.explain()
    shuffles = [
        plan_line
        for plan_line in capsys.readouterr().out.splitlines()
        if "Exchange" in plan_line
    ]
    assert not [plan_line for plan_line in shuffles if "customer_id#" in plan_line]
