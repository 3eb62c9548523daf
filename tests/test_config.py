"""Test configuration loading and validation."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.building import DAY_1
from tillhouse import CleaningRules, ConfigError, Constraint, LakeConfig
from tillhouse.config import LAYER_FOLDERS, parse_run_date


def test_example_config_matches_defaults():
    example_path = Path(__file__).parents[1] / "config" / "example.yml"
    assert LakeConfig.from_file(example_path) == LakeConfig(
        "/data/lake", base_paths=LAYER_FOLDERS
    )


def test_paths_are_resolved_from_config():
    config = LakeConfig.from_dict(
        {
            "root": "hdfs://store/lake/",
            "dataset": "shop",
            "raw": {"raw_path": "/drop/{run_date}_*.csv"},
            "silver": {"base_path": "clean", "dataset_name": "lines"},
        }
    )
    assert config.delivery_path(DAY_1) == "/drop/2025-03-01_*.csv"
    bronze_path = config.run_path("bronze", DAY_1)
    assert bronze_path == "hdfs://store/lake/bronze/shop/ingest_date=2025-03-01"
    assert config.run_path("silver", DAY_1).endswith(
        "lake/clean/lines/ingest_date=2025-03-01"
    )
    assert config.mart_path("top_products", DAY_1).endswith(
        "gold/shop/ds=2025-03-01/top_products"
    )
    assert config.report_path(DAY_1).endswith(
        "quality_reports/shop/ingest_date=2025-03-01/validation.json"
    )


def test_rules_accept_header_names_and_comparison_operators():
    bounds = {"Quantity": {"gte": 1, "lt": 9}}
    rules = {"drop_if_null": ["CustomerID"], "numeric_constraints": bounds}
    config = LakeConfig.from_dict(
        {"root": "x", "silver": {"rules": rules, "dedup_keys": None}}
    )
    constraints = (Constraint("quantity", "gte", 1), Constraint("quantity", "lt", 9))
    assert config.rules == CleaningRules(("customer_id",), constraints, ())


@pytest.mark.parametrize(
    "settings",
    [
        {"root": None},
        {"silvr": {}},
        {"silver": {"rules": {"drop_if_nul": []}}},
        {"silver": {"dedup_keys": "invoice_no"}},
        {"silver": {"rules": {"numeric_constraints": {"quantity": {"above": 0}}}}},
        {"silver": {"rules": {"numeric_constraints": {"quantity": {"gt": "0"}}}}},
        {"bronze": {"inferred_columns": ["till_no"]}},
        {"gold": {"ranked_files": 0}},
        {"quality": {"mart_suites": {"weekly": "strict"}}},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ConfigError):
        LakeConfig.from_dict({"root": "x"} | settings)


@pytest.mark.parametrize(
    "value",
    [
        "2025-2-3",
        "20250203",
        "2025-02-30",
        "2025-02-03\n",
        "--config",
        "",
        datetime.min,
    ],
)
def test_rejects_malformed_run_date(value):
    with pytest.raises(ConfigError):
        parse_run_date(value)


def test_run_date_defaults_to_today():
    before = date.today()
    assert before <= parse_run_date(None) <= date.today()


def test_parses_minio_bucket_and_per_suite_keys():
    suites = {"silver_suite_name": "lines", "gold_customer_rfm_suite_name": "buyers"}
    settings = {
        "project": {"name": "shop"},
        "minio": {"bucket": "sales"},
        "quality": suites,
    }
    assert LakeConfig.from_dict(settings) == LakeConfig(
        "s3a://sales", suite_name="lines", mart_suites={"customer_rfm": "buyers"}
    )
