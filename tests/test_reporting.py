"""Tests for reports and history tables when column types differ between ingested batches."""

from dataclasses import replace
from datetime import date

import pytest
from tests.building import DAY_1, DAY_2, create_df, line, make_text_line
from tests.comparing import assert_same_rows
from tillhouse import CleaningRules, ConfigError, Constraint, plans
from tillhouse.analytics.customers import panel_sample
from tillhouse.operators.cleaning import standardize
from tillhouse.plans import (
    REPORTS,
    backfill_silver,
    run_history,
    run_report,
    run_validation,
)
from tillhouse.plans.history import (
    AllTimeDailyRevenue,
    LineHistory,
    compute_lifetime_rfm,
    read_rfm_snapshots,
)
from tillhouse.sources.layers import import_delivery, import_layer
from tillhouse.sources.tables import read_table


def test_report_excludes_data_ingested_after_run_date(spark, lake):
    refund = make_text_line(invoice_no="C1", quantity="-1", ingest_date=DAY_2)
    import_layer(create_df(spark, "bronze_typed", [line()]), lake, "bronze")
    import_layer(create_df(spark, "bronze_lines", [refund]), lake, "bronze")
    name = "returns_matched_to_sales"
    assert [run_report(spark, lake, name, day) for day in (DAY_1, DAY_2)] == [0, 1]
    matched_row = spark.read.parquet(
        f"{lake.root}/reports/sales/ds={DAY_2}/{name}"
    ).first()
    assert (matched_row.customer_id, matched_row.sale_invoice_no) == ("7", "900")


@pytest.mark.parametrize("name", ["weather", "invoice_totals"])
def test_unknown_report_or_empty_lake_raises_config_error(spark, lake, name):
    with pytest.raises(ConfigError):
        run_report(spark, lake, name, DAY_1)


@pytest.mark.parametrize(
    "rules",
    [
        CleaningRules(
            required=("customer_id",), constraints=(Constraint("total_price", "lt", 9),)
        ),
        CleaningRules(dedup_keys=("invoice_no",)),
        CleaningRules(required=(), constraints=(), dedup_keys=()),
    ],
)
def test_reconciliation_matches_silver_under_configured_rules(
    spark, lake, events, rules
):
    rows = [line(), line(), line(quantity=2, description="Z"), line(quantity=9)]
    rows += [line(customer_id=None), line(quantity=-1), line(unit_price=None)]
    lake = replace(lake, rules=rules)
    import_layer(create_df(spark, "bronze_typed", rows), lake, "bronze")
    plans.run_silver(spark, lake, DAY_1)
    silver_df = plans.read_silver(spark, lake)
    run_report(spark, lake, "layer_reconciliation", DAY_1)
    reconciliation_df = spark.read.parquet(events()[-1]["path"])
    retained_totals = (
        reconciliation_df.filter("fate = 'kept'")
        .select("row_count", "units", "amount")
        .first()
    )
    assert (
        retained_totals
        == silver_df.selectExpr("count(*)", "sum(quantity)", "sum(total_price)").first()
    )
    assert reconciliation_df.groupBy().sum("row_count", "units", "amount").first() == (
        7,
        22,
        47.5,
    )


def test_history_and_panel_sample_handle_id_change_from_numeric_to_string(
    spark, lake, tmp_path
):
    numeric_id_rows = [line(customer_id=n) for n in range(60)]
    import_layer(create_df(spark, "silver_lines", numeric_id_rows), lake, "silver")
    run_history(spark, lake, DAY_1)
    panel_ids = {
        str(row.customer_id)
        for row in panel_sample(plans.read_silver(spark, lake)).collect()
    }
    day_2_rows = [line(ingest_date=DAY_2), line(invoice_no="901", ingest_date=DAY_2)]
    import_layer(
        standardize(create_df(spark, "bronze_typed", day_2_rows), True), lake, "silver"
    )
    run_history(spark, lake, DAY_2)

    silver_df = plans.read_silver(spark, lake)
    history_path = lake.layer_path("history")
    assert (
        panel_ids
        and {row.customer_id for row in panel_sample(silver_df).collect()} == panel_ids
    )
    rebuilt_history = LineHistory(spark, str(tmp_path / "rebuilt"), silver_df.schema)
    rebuilt_history.merge(silver_df)
    incremental_history = LineHistory(spark, f"{history_path}/lines", silver_df.schema)
    assert_same_rows(
        incremental_history.read().collect(), rebuilt_history.read().collect()
    )
    snapshots_df = read_rfm_snapshots(
        spark, f"{history_path}/customer_rfm", silver_df.schema
    )
    assert_same_rows(
        snapshots_df.collect(),
        compute_lifetime_rfm(silver_df, [DAY_1, DAY_2]).collect(),
    )
