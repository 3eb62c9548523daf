"""Tests for the violation counts of each expectation type."""

import json
import math
from pathlib import Path

import pytest

from tests.building import create_df, line
from tillhouse import ConfigError
from tillhouse.functions.expectations import EXPECTATIONS
from tillhouse.operators.checks import Suite, load_suite

ROWS = [
    line(stock_code="A", quantity=1, unit_price=1.0, customer_id=1),
    line(stock_code="A", quantity=2, unit_price=3.0, customer_id=None),
    line(stock_code="A", quantity=3, unit_price=math.nan, customer_id=None),
    line(stock_code="🎀b", quantity=6, unit_price=2.0, customer_id=2),
    line(stock_code=None, quantity=None, unit_price=2.0, customer_id=None),
]
CODE = {"column": "StockCode"}
UNITS = {"column": "quantity"}
PAIR = {"column_A": "quantity", "column_B": "unit_price"}

# (expectation type without the "expect_" prefix, kwargs, expected violation count in ROWS)
CASES = [
    ("column_values_to_not_be_null", CODE, 1),
    ("column_values_to_not_be_null", CODE | {"mostly": 0.8}, 0),
    ("column_values_to_not_be_null", CODE | {"mostly": 0.81}, 1),
    ("column_values_to_be_null", CODE, 4),
    ("column_values_to_be_between", {"column": "unit_price", "max_value": 2}, 2),
    ("column_values_to_be_between", UNITS | {"max_value": 1, "mostly": 0.6}, 2),
    ("column_values_to_be_in_set", CODE | {"value_set": ["A", None]}, 1),
    ("column_values_to_not_be_in_set", UNITS | {"value_set": [1, 6]}, 2),
    ("column_values_to_match_regex", CODE | {"regex": "b"}, 3),
    ("column_values_to_not_match_regex", CODE | {"regex": "^b"}, 0),
    ("column_value_lengths_to_be_between", CODE | {"min_value": 2, "max_value": 2}, 3),
    ("column_pair_values_A_to_be_greater_than_B", PAIR, 3),
    ("column_pair_values_A_to_be_greater_than_B", PAIR | {"or_equal": True}, 2),
    ("column_values_to_be_unique", CODE, 2),
    ("column_values_to_be_unique", {"column": "customer_id"}, 0),
    ("compound_columns_to_be_unique", {"column_list": ["StockCode", "customer_id"]}, 1),
    ("table_row_count_to_be_between", {"min_value": 5}, 0),
    ("table_row_count_to_be_between", {"max_value": 5, "strict_max": True}, 1),
    (
        "column_unique_value_count_to_be_between",
        CODE | {"min_value": 2, "max_value": 2},
        0,
    ),
    ("column_min_to_be_between", UNITS | {"min_value": 2}, 1),
    ("column_max_to_be_between", {"column": "unit_price", "max_value": 1e300}, 1),
    ("column_mean_to_be_between", UNITS | {"min_value": 3, "max_value": 3}, 0),
    ("column_sum_to_be_between", UNITS | {"max_value": 11}, 1),
    (
        "column_to_exist",
        CODE | {"meta": {"owner": "finance"}, "result_format": "BASIC"},
        0,
    ),
    ("column_values_to_be_of_type", UNITS | {"type_": "IntegerType"}, 0),
    ("column_values_to_be_in_type_list", UNITS | {"type_list": ["bigint", "int"]}, 0),
]


def build_suite(path: Path, cases: list[tuple], **settings) -> Suite:
    expectations = [
        {"expectation_type": f"expect_{name}", "kwargs": kwargs}
        for name, kwargs, _ in cases
    ]
    path.write_text(json.dumps({"expectations": expectations, **settings}))
    return load_suite(path)


def test_counts_violations_for_every_expectation_type(spark, tmp_path):
    df = create_df(spark, "silver_lines", ROWS)
    suite = build_suite(tmp_path / "all.json", CASES)
    assert {check.expectation_type for check in suite.checks} == EXPECTATIONS.keys()
    [counts] = df.agg(suite.violations(df.schema)).first()
    assert [
        (*case[:2], count) for case, count in zip(CASES, counts, strict=True)
    ] == CASES


def test_schema_checks_fail_on_missing_column_or_type_mismatch(spark, tmp_path):
    cases = [
        ("column_to_exist", {"column": "till_no"}, 1),
        (
            "column_values_to_be_of_type",
            {"column": "till_no", "type_": "IntegerType"},
            1,
        ),
        ("column_values_to_be_of_type", UNITS | {"type_": "LongType"}, 1),
        (
            "column_values_to_be_in_type_list",
            CODE | {"type_list": ["bigint", "int"]},
            1,
        ),
    ]
    df = create_df(spark, "silver_lines", ROWS)
    suite = build_suite(tmp_path / "schema.json", cases)
    suite.require_usable(df.schema)
    assert df.agg(suite.violations(df.schema)).first()[0] == [1] * 4


def test_empty_table_fails_only_minimum_count_checks(spark, tmp_path):
    df = create_df(spark, "silver_lines", [])
    suite = build_suite(tmp_path / "all.json", CASES)
    [counts] = df.agg(suite.violations(df.schema)).first()
    assert [
        case[0] for case, count in zip(CASES, counts, strict=True) if count != 0
    ] == [
        "table_row_count_to_be_between",
        "column_unique_value_count_to_be_between",
    ]


def test_suite_inherits_checks_and_rejects_circular_extends(tmp_path):
    build_suite(tmp_path / "base.json", CASES[:1])
    child_suite = build_suite(tmp_path / "longer.json", CASES[-1:], extends="base")
    assert [(check.number, check.subject) for check in child_suite.checks] == [
        (1, "stock_code"),
        (2, "quantity"),
    ]
    with pytest.raises(ConfigError, match="extends itself"):
        build_suite(tmp_path / "base.json", [], extends="longer")
