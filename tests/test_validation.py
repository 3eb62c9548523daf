"""Tests for the data quality gate and its validation reports."""

import json
import math
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.building import DAY_1, DAY_2, create_df, line
from tillhouse import ConfigError, QualityGateError
from tillhouse.functions.expectations import BETWEEN, NOT_NULL
from tillhouse.plans import run_mart_validation, run_validation
from tillhouse.sources.layers import import_layer


def read_json_documents(path: str) -> list[dict]:
    return [
        json.loads(part_file.read_text())
        for part_file in sorted(Path(path).rglob("part-*"))
    ]


def with_suite(lake, folder: Path, kind: str, **kwargs):
    suite = {"expectations": [{"expectation_type": kind, "kwargs": kwargs}]}
    (folder / "own.json").write_text(json.dumps(suite))
    return replace(lake, suite_dir=str(folder), suite_name="own")


def test_failed_validation_writes_report_before_raising(spark, lake, events):
    import_layer(
        create_df(spark, "silver_lines", [line(), line(total_price=-1.0)]),
        lake,
        "silver",
    )
    with pytest.raises(QualityGateError, match="total_price"):
        run_validation(spark, lake, DAY_1)

    [report] = read_json_documents(lake.report_path(DAY_1))
    results = report.pop("results")
    assert report == {
        "dataset": "sales",
        "ingest_date": "2025-03-01",
        "suite_name": "silver",
        "success": False,
    }
    assert [result["success"] for result in results] == [True] * 6 + [False]
    assert results[6]["kwargs"] == {
        "column": "total_price",
        "min_value": 0,
        "strict_min": False,
    }
    expected_event = {
        "stage": "write_report",
        "path": lake.report_path(DAY_1),
        "success": False,
    }
    assert events()[-1].items() >= expected_event.items()


def test_successful_rerun_overwrites_report(spark, lake):
    import_layer(create_df(spark, "silver_lines", [line(country=None)]), lake, "silver")
    with pytest.raises(QualityGateError):
        run_validation(spark, lake, DAY_1)
    valid_rows = [line(unit_price=math.nan), line(quantity=None), line(country="")]
    import_layer(create_df(spark, "silver_lines", valid_rows), lake, "silver")
    report = run_validation(spark, lake, DAY_1)
    assert report["success"]
    assert read_json_documents(lake.report_path(DAY_1)) == [report]


def test_missing_partition_raises_but_empty_partition_passes(spark, lake):
    with pytest.raises(AnalysisException):
        run_validation(spark, lake, DAY_1)
    Path(lake.run_path("silver", DAY_1)).mkdir(parents=True)
    assert run_validation(spark, lake, DAY_1)["success"]


def test_strict_suite_rejects_duplicates_and_empty_partition(spark, lake):
    strict_config = replace(lake, suite_name="silver_strict")
    import_layer(create_df(spark, "silver_lines", [line(), line()]), lake, "silver")
    assert run_validation(spark, lake, DAY_1)["success"]
    with pytest.raises(QualityGateError, match="columns_to_be_unique"):
        run_validation(spark, strict_config, DAY_1)
    Path(lake.run_path("silver", DAY_2)).mkdir()
    with pytest.raises(QualityGateError, match="row_count"):
        run_validation(spark, strict_config, DAY_2)


def test_strict_max_excludes_boundary_value(spark, lake, tmp_path):
    import_layer(create_df(spark, "silver_lines", [line(quantity=3)]), lake, "silver")
    bound = {"column": "Quantity", "max_value": 3}
    assert run_validation(spark, with_suite(lake, tmp_path, BETWEEN, **bound), DAY_1)[
        "success"
    ]
    with pytest.raises(QualityGateError):
        run_validation(
            spark, with_suite(lake, tmp_path, BETWEEN, **bound, strict_max=True), DAY_1
        )


@pytest.mark.parametrize(
    ("kind", "kwargs"),
    [
        ("expect_column_values_to_look_fine", {"column": "country"}),
        (NOT_NULL, {"column": "till_no"}),
        (NOT_NULL, {"column": "country", "mostyl": 0.9}),
        (NOT_NULL, {"column": "country", "mostly": 90}),
        (NOT_NULL, {}),
        (BETWEEN, {"column": "quantity", "min_value": "1"}),
        ("expect_column_values_to_match_regex", {"column": "country"}),
        ("expect_compound_columns_to_be_unique", {"column_list": []}),
        ("expect_column_mean_to_be_between", {"column": "country", "min_value": 0}),
        (BETWEEN, {"column": "country", "min_value": 0}),
        (BETWEEN, {"column": "quantity"}),
    ],
)
def test_invalid_expectation_raises_config_error(spark, lake, tmp_path, kind, kwargs):
    import_layer(create_df(spark, "silver_lines", [line()]), lake, "silver")
    with pytest.raises(ConfigError):
        run_validation(spark, with_suite(lake, tmp_path, kind, **kwargs), DAY_1)
