"""Test uniqueness and distinct-count checks on tables with too many keys for a single task."""

import json
import math
from dataclasses import replace

import pytest

from tests.building import DAY_1, DAY_2, create_df, line
from tests.comparing import assert_same_rows
from tillhouse.operators import distinct
from tillhouse.operators.checks import evaluate_suites, load_suite
from tillhouse.plans.validation import check_marts, check_silver_run
from tillhouse.sources.layers import import_layer

CHECKS = {
    "expect_compound_columns_to_be_unique": {
        "column_list": ["unit_price", "customer_id"]
    },
    "expect_column_values_to_be_unique": {"column": "customer_id"},
    "expect_column_unique_value_count_to_be_between": {
        "column": "customer_id",
        "min_value": 1,
    },
    "expect_column_values_to_not_be_null": {"column": "unit_price"},
}
ROWS = [
    *(
        line(unit_price=price)
        for price in (0.0, -0.0, math.nan, math.nan, None, None, 1.0)
    ),
    *[line(customer_id=None)] * 9,
    *[line(unit_price=None, customer_id=None, ingest_date=DAY_2)] * 2,
]
VIOLATIONS = {DAY_1: [11, 6, 0, 2], DAY_2: [0, 0, 1, 2]}
EXPECTED = [
    (day, *result)
    for day, counts in VIOLATIONS.items()
    for result in enumerate(counts, 1)
]


@pytest.fixture
def suite(tmp_path, monkeypatch):
    monkeypatch.setattr(distinct, "KEYS_PER_TASK", 3)
    expectations = [
        {"expectation_type": check_type, "kwargs": kwargs}
        for check_type, kwargs in CHECKS.items()
    ]
    (tmp_path / "keys.json").write_text(json.dumps({"expectations": expectations}))
    return load_suite(tmp_path / "keys.json")


def test_partition_count_scales_with_key_count(spark, suite, capsys):
    results_df = evaluate_suites(create_df(spark, "silver_lines", ROWS), [suite, suite])
    actual = results_df.select("ingest_date", "check_no", "violations").collect()
    assert_same_rows(actual, EXPECTED * 2)
    results_df.explain()
    plan = capsys.readouterr().out
    assert "count(distinct" not in plan
    assert ", 6), REPARTITION_BY_NUM" in plan


def test_silver_and_mart_checks_report_same_violation_counts(
    spark, lake, tmp_path, suite
):
    lake = replace(lake, suite_dir=str(tmp_path), suite_name=suite.name)
    lines_df = create_df(spark, "silver_lines", ROWS)
    for day in import_layer(lines_df, lake, "silver"):
        assert check_silver_run(spark, lake, day)[1] == VIOLATIONS[day]

    marts = {"customer_rfm": lines_df.withColumnRenamed("ingest_date", "ds")}
    suite_name = lake.mart_suite("customer_rfm")
    results_df = check_marts(
        spark,
        lake,
        marts,
        {suite_name: replace(suite, name=suite_name)},
        [DAY_1, DAY_2],
    )
    assert_same_rows(
        results_df.select("ds", "check_no", "violations").collect(), EXPECTED
    )
