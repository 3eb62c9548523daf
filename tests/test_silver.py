"""Tests for the silver job, including backfill and quarantine."""

from dataclasses import replace

import pytest

from tests.building import (
    DAY_1,
    DAY_2,
    DAY_3,
    get_file_mtimes,
    create_df,
    line,
    make_text_line,
)
from tillhouse import CleaningRules, ConfigError
from tillhouse.plans import backfill_silver, read_silver, run_quarantine, run_silver
from tillhouse.plans.silver import read_quarantine
from tillhouse.schema import LINE_COLUMNS
from tillhouse.sources.layers import import_delivery, import_layer


def test_logs_row_count_for_each_stage(spark, lake, events):
    invalid_rows = [make_text_line(quantity="0"), make_text_line(country=None)]
    rows = [make_text_line(), make_text_line(unit_price="2.50"), *invalid_rows]
    import_layer(create_df(spark, "bronze_lines", rows), lake, "bronze")
    run_silver(spark, lake, DAY_1)
    expected_counts = {
        "read_bronze": 4,
        "after_standardize": 4,
        "after_drop_nulls": 3,
        "after_numeric_rules": 2,
        "after_dedup": 1,
    }
    context = {"layer": "silver", "ingest_date": "2025-03-01"}
    assert events() == [
        *(
            context | {"stage": stage, "rows": count}
            for stage, count in expected_counts.items()
        ),
        context | {"stage": "write_done", "path": lake.run_path("silver", DAY_1)},
    ]
    silver_df = spark.read.parquet(lake.run_path("silver", DAY_1))
    assert silver_df.select("ingest_date", "total_price").collect() == [(DAY_1, 7.5)]


@pytest.mark.parametrize(
    ("keys", "left"),
    [((), 3), (("customer_id",), 2), ((*LINE_COLUMNS, "total_price"), 2)],
)
def test_invalid_rows_are_not_deduplicated_with_valid_rows(spark, lake, keys, left):
    rows = [
        line(),
        line(),
        line(customer_id=None),
        line(quantity=0),
        line(country=None),
    ]
    import_layer(create_df(spark, "bronze_typed", rows), lake, "bronze")
    counts = run_silver(
        spark, replace(lake, rules=CleaningRules(dedup_keys=keys)), DAY_1
    )
    assert list(counts.values()) == [5, 5, 4, 3, left]
    assert read_silver(spark, lake).select("total_price").collect() == [(7.5,)] * left


def test_rerun_with_no_valid_rows_clears_only_its_partition(spark, lake):
    guest_rows = [line(customer_id=None, ingest_date=day) for day in (DAY_1, DAY_2)]
    for day in import_layer(
        create_df(spark, "bronze_typed", guest_rows), lake, "bronze"
    ):
        run_silver(spark, lake, day)
    mtimes_before = get_file_mtimes(lake.run_path("silver", DAY_1))
    counts = run_silver(
        spark, replace(lake, rules=CleaningRules(required=("customer_id",))), DAY_2
    )
    assert list(counts.values()) == [1, 1, 0, 0, 0]
    assert read_silver(spark, lake).select("ingest_date").collect() == [(DAY_1,)]
    assert get_file_mtimes(lake.run_path("silver", DAY_1)) == mtimes_before


def test_cleans_bronze_with_source_header_names(spark, lake):
    spark.sql(
        "SELECT 41 AS InvoiceNo, 'K1' AS StockCode, 2 AS Quantity, '2/14/2025 9:05' AS InvoiceDate,"
        " 1.5D AS UnitPrice, 7 AS CustomerID, 'Marenza' AS Country"
    ).write.parquet(lake.run_path("bronze", DAY_1))
    run_silver(spark, lake, DAY_1)
    silver_df = read_silver(spark, lake).select(
        "invoice_no", "customer_id", "total_price"
    )
    assert silver_df.collect() == [("41", 7, 3.0)]


def test_reads_partitions_with_different_schemas_as_one_table(spark, lake):
    import_layer(create_df(spark, "bronze_typed", [line()]), lake, "bronze")
    import_layer(
        create_df(spark, "bronze_lines", [make_text_line(ingest_date=DAY_2)]),
        lake,
        "bronze",
    )
    run_silver(spark, replace(lake, store_header_names=True), DAY_1)
    run_silver(spark, lake, DAY_2)
    silver_df = read_silver(spark, lake).select(
        "ingest_date", "invoice_no", "customer_id"
    )
    assert sorted(silver_df.collect()) == [(DAY_1, "900", "7"), (DAY_2, "900", "7")]


def test_backfill_unifies_types_and_respects_date_range(spark, lake):
    typed_rows = [line(ingest_date=day) for day in (DAY_1, DAY_2)]
    text_rows = [make_text_line(ingest_date=day) for day in (DAY_2, DAY_3)]
    import_delivery(create_df(spark, "bronze_typed", typed_rows), lake, "typed")
    import_delivery(create_df(spark, "bronze_lines", text_rows), lake, "text")
    run_silver(spark, lake, DAY_3)
    mtimes_before = get_file_mtimes(lake.run_path("silver", DAY_3))

    assert backfill_silver(spark, lake, "2025-01-01", DAY_2) == [DAY_1, DAY_2]
    silver_df = spark.read.parquet(lake.layer_path("silver")).select(
        "ingest_date", "customer_id"
    )
    assert sorted(silver_df.collect()) == [(DAY_1, "7"), (DAY_2, "7"), (DAY_3, "7")]
    assert get_file_mtimes(lake.run_path("silver", DAY_3)) == mtimes_before
    with pytest.raises(ConfigError):
        backfill_silver(spark, lake, DAY_2, DAY_1)


def test_quarantine_rerun_clears_rows_that_now_pass(spark, lake):
    rows = [make_text_line(quantity="-2", ingest_date=day) for day in (DAY_1, DAY_2)]
    for day in import_layer(create_df(spark, "bronze_lines", rows), lake, "bronze"):
        run_quarantine(spark, lake, day)
    run_quarantine(spark, replace(lake, rules=CleaningRules(constraints=())), DAY_2)
    quarantine_df = read_quarantine(spark, lake).select(
        "ingest_date", "quantity", "failed_column", "reason"
    )
    assert quarantine_df.collect() == [(DAY_1, "-2", "quantity", "out_of_range")]
