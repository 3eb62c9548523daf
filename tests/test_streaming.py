"""Tests for streaming jobs with out-of-order batches, restarts and batch replay."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random

import pytest
from tests.building import line, write_table
from tillhouse.config import BUNDLED_SUITES
from tillhouse.operators.checks import load_suite
from tillhouse.sources.tables import stream_table
from tillhouse.streaming import layers, marts, refunds

SILVER_SUITE = load_suite(BUNDLED_SUITES / "silver.json")
JOBS = {
    "stream_bronze_ingest": ("csv_lines", layers.live_bronze),
    "stream_silver_transform": ("bronze_lines", layers.live_silver),
    "stream_quality_monitor": (
        "bronze_typed",
        partial(layers.live_violations, suite=SILVER_SUITE),
    ),
    "stream_daily_revenue": ("silver_lines", marts.live_daily_revenue),
    "stream_customer_rfm": ("silver_lines", marts.live_customer_rfm),
    "stream_trending_products": ("silver_lines", marts.live_trending_products),
    "stream_unmatched_returns": ("bronze_typed", refunds.live_unmatched_returns),
}


def delete_last_commit(job_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after a batch is written."""
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_late_arriving_sale_clears_alert_only_within_720_hours(spark, tmp_path):
    refunded_at = datetime(2025, 3, 20, 12)
    epsilon = timedelta(microseconds=1)
    sold_at = {
        "same moment": refunded_at,
        "last moment": refunded_at - timedelta(hours=720),
        "too early": refunded_at - timedelta(hours=720) - epsilon,
        "too late": refunded_at + epsilon,
    }
    returns = [
        line(invoice_no="C1", stock_code=code, quantity=-1, invoice_date=refunded_at)
        for code in sold_at
    ]

    def ingest_and_get_alerts(rows: list[dict]) -> list[str]:
        write_table(tmp_path, "bronze_typed", rows)
        stream_df = stream_table(spark, str(tmp_path), "bronze_typed")
        alerts_df = refunds.live_unmatched_returns(
            stream_df, str(tmp_path / "job")
        ).catch_up()
        return sorted(row.stock_code for row in alerts_df.collect())

    assert ingest_and_get_alerts(returns) == sorted(sold_at)
    late_sales = [
        line(stock_code=code, invoice_date=time) for code, time in sold_at.items()
    ]
    assert ingest_and_get_alerts(late_sales) == ["too early", "too late"]
    assert ingest_and_get_alerts(returns) == ["too early", "too late"]
