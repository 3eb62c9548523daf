"""Tests for expectation suites proposed by profiling earlier run dates."""

import json
import math
from dataclasses import replace

import pytest

from tests.building import DAY_1, DAY_2, DAY_3, create_df, line
from tillhouse import plans
from tillhouse.errors import ConfigError, QualityGateError
from tillhouse.functions.expectations import BETWEEN, IN_SET, NOT_NULL
from tillhouse.operators.checks import load_suite
from tillhouse.plans import proposals, validation
from tillhouse.sources import layers

HISTORICAL_ROWS = [
    *[line()] * 4,
    line(customer_id=None, quantity=9),
    line(unit_price=math.nan, country="marenza"),
    line(ingest_date=DAY_2, stock_code="K2"),
    line(ingest_date=DAY_2, quantity=-1, stock_code="RETURNED", description=None),
]
LATEST_ROWS = [
    *[line(ingest_date=DAY_3, quantity=9)] * 2,
    *[line(ingest_date=DAY_3, stock_code="RETURNED")] * 2,
    line(ingest_date=DAY_3, customer_id=None, country=None),
    line(ingest_date=DAY_3, unit_price=math.nan),
]


@pytest.mark.parametrize(("inline", "argument"), [(2, "value_set"), (1, "value_table")])
def test_proposal_profiles_valid_rows_and_validates_all_rows(
    spark, lake, tmp_path, inline, argument
):
    silver_suite = load_suite(lake.suite_path("silver"))
    lake = replace(lake, suite_dir=tmp_path.as_uri(), suite_name="proposed")
    history_df = create_df(spark, "silver_lines", HISTORICAL_ROWS)
    assert proposals.propose_suite(
        history_df, silver_suite, lake.suite_path("proposed"), inline
    )
    suite_json = json.loads((tmp_path / "proposed.json").read_text())
    assert argument in suite_json["expectations"][-1]["kwargs"]

    layers.import_layer(create_df(spark, "silver_lines", LATEST_ROWS), lake, "silver")
    results = {
        row[:2]: row[2:]
        for row in proposals.evaluate_proposed_suite(spark, lake, DAY_3).collect()
    }
    assert len(results) == 14
    assert results[NOT_NULL, "customer_id"] == (5 / 6, None, None, None, 1, True)
    assert results[NOT_NULL, "description"] == (1.0, None, None, None, 0, True)
    assert results[NOT_NULL, "country"] == (1.0, None, None, None, 1, False)
    assert results[BETWEEN, "quantity"] == (None, 3.0, 9.0, None, 0, True)
    assert results[BETWEEN, "unit_price"] == (None, 2.5, 2.5, None, 1, False)
    assert results[IN_SET, "country"] == (None, None, None, 2, 0, True)
    assert results[IN_SET, "stock_code"] == (None, None, None, 2, 2, False)
    assert [
        row.success for row in validation.read_validation_reports(spark, lake).collect()
    ] == [False]


def test_proposal_job_writes_usable_suite_and_refuses_to_overwrite(
    spark, lake, tmp_path
):
    layers.import_layer(
        create_df(spark, "silver_lines", HISTORICAL_ROWS + LATEST_ROWS), lake, "silver"
    )
    output_path = str(tmp_path / "learned.json")
    with pytest.raises(ConfigError, match="no sound row"):
        plans.run_proposal(spark, lake, output_path, DAY_1)
    plans.run_proposal(spark, lake, output_path, DAY_3)
    with pytest.raises(ConfigError, match="exists"):
        plans.run_proposal(spark, lake, output_path, DAY_3)

    lake_with_proposal = replace(lake, suite_dir=str(tmp_path), suite_name="learned")
    with pytest.raises(QualityGateError, match=r"in_set\(stock_code\)"):
        plans.run_validation(spark, lake_with_proposal, DAY_3)
