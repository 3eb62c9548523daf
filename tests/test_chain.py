"""Test the pipeline end to end: quality gate, restarts and CLI. The CSV records are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.building import DAY_1, DAY_2, write_raw_csv, line, write_table
from tillhouse import CleaningRules
from tillhouse.cli import main
from tillhouse.plans import run_bronze, run_chain
from tillhouse.streaming.feeds import FEEDS

SALE = "41,K1,FELT HAT,2,2025-02-14 09:05:00,2.5,7,Marenza"
RETURN = "C42,K1,FELT HAT,-1,2025-02-15 09:05:00,2.5,7,Marenza"
KEEP_RETURNS = CleaningRules(constraints=())


def test_missing_input_fails_pipeline_before_any_write(spark, lake):
    with pytest.raises(AnalysisException):
        run_chain(spark, lake, DAY_1)
    assert not Path(lake.root).exists()


@pytest.fixture
def tillhouse(spark, lake, tmp_path):
    """Return a function that runs the CLI against the test's data lake."""

    def run_cli(command: str, **settings) -> int:
        config_path = tmp_path / "lake.json"
        config_path.write_text(json.dumps({"root": lake.root, **settings}))
        return main([*command.split(), "--config", str(config_path)])

    return run_cli


def test_query_command_reads_table_directory_and_does_not_overwrite_output(
    spark, tmp_path
):
    write_table(tmp_path, "silver_lines", [line()])
    command = [
        "query",
        "invoice_totals",
        "--tables",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(command) == 0
    assert spark.read.parquet(f"{tmp_path}/out").first().revenue == 7.5
    with pytest.raises(AnalysisException):
        main(command)


def test_stream_resumes_across_cli_invocations(spark, tmp_path):
    tables_dir = str(tmp_path)
    stream_dir = str(tmp_path / "live")
    for customer_id in (7, 8):
        write_table(tmp_path, "silver_lines", [line(customer_id=customer_id)])
        assert (
            main(
                [
                    "stream",
                    "daily_revenue",
                    "--tables",
                    tables_dir,
                    "--folder",
                    stream_dir,
                ]
            )
            == 0
        )
    [daily_row] = (
        FEEDS["daily_revenue"].open(spark, tables_dir, stream_dir).read().collect()
    )
    assert (daily_row.revenue, daily_row.orders, daily_row.customers) == (15.0, 1, 2)


def test_exit_code_distinguishes_failed_checks_from_invalid_config(lake, tillhouse):
    write_raw_csv(lake, DAY_1, RETURN)
    assert (
        tillhouse(f"run --date {DAY_1}", silver={"rules": {"numeric_constraints": {}}})
        == 3
    )
    assert tillhouse(f"run --date {DAY_1}", silvr={}) == 2
    for command in ("run --date 2025-02-30", "gold"):
        with pytest.raises(SystemExit, match="2"):
            tillhouse(command)


def test_compaction_merges_partitions_with_different_column_names_and_types(
    spark, lake, tillhouse
):
    write_raw_csv(lake, DAY_1, SALE)
    write_raw_csv(lake, DAY_2, SALE)
    run_chain(spark, replace(lake, store_header_names=True), DAY_1, marts=())
    numeric_id_config = replace(lake, inferred_columns=("invoice_date", "customer_id"))
    run_chain(spark, numeric_id_config, DAY_2, marts=())
    target = f"{lake.root}/by_month"
    assert tillhouse(f"compact --target {target}") == 0
    compacted_df = spark.read.parquet(target).select(
        "ingest_date", "customer_id", "total_price"
    )
    assert sorted(compacted_df.collect()) == [(DAY_1, "7", 5.0), (DAY_2, "7", 5.0)]
