"""Tests for table maintenance across run dates: upserts, snapshots and compaction."""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.building import DAY_1, DAY_2, create_df, line, write_table
from tests.comparing import assert_same_rows
from tillhouse import ConfigError
from tillhouse.plans.compaction import compact_by_month
from tillhouse.plans.history import (
    AllTimeDailyRevenue,
    LineHistory,
    add_rfm_snapshot,
    read_rfm_snapshots,
    store_rfm_snapshots,
)
from tillhouse.sources import batch_table
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.tables import read_table, create_local_dataframe

KEY_VALUE_SCHEMA = "key int, value int"


def test_upserts_keep_latest_value_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["key"],
        snapshot_every=3,
    )
    rng, expected = Random(0), {}
    assert table.read().collect() == []
    for step in range(8):
        changes = {
            key: rng.choice([step, None]) for key in rng.sample([None, 1, 2, 3, 4], 2)
        }
        table.upsert(
            create_local_dataframe(spark, list(changes.items()), KEY_VALUE_SCHEMA)
        )
        expected |= changes
        assert_same_rows(table.read().collect(), expected.items())
    input_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
    assert input_dirs == {"snapshot=6", "changes=7"}


def test_uncommitted_upsert_is_ignored_and_overwritten(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
    )
    table.upsert(create_local_dataframe(spark, [(1, 10)], KEY_VALUE_SCHEMA))
    table.upsert(create_local_dataframe(spark, [(1, 11), (2, 20)], KEY_VALUE_SCHEMA))
    (tmp_path / "changes=1" / "_SUCCESS").unlink()
    assert table.read().collect() == [(1, 10)]
    table.upsert(create_local_dataframe(spark, [(3, 30)], KEY_VALUE_SCHEMA))
    assert sorted(table.read().collect()) == [(1, 10), (3, 30)]


def test_incremental_run_recomputes_only_affected_days(spark, tmp_path):
    late_row = line(stock_code="K2", ingest_date=DAY_2)
    rows = [line(), line(invoice_date=datetime(2025, 2, 1)), late_row]
    mart = AllTimeDailyRevenue(spark, str(tmp_path))
    for day in (DAY_1, DAY_2):
        mart.apply(create_df(spark, "silver_lines", rows), day, day)
    updated_rows = spark.read.parquet(str(tmp_path / "changes=1")).collect()
    assert updated_rows == [(date(2025, 2, 14), 15.0, 1, 1, DAY_2, DAY_1)]


def test_compaction_splits_large_month_into_balanced_sorted_files(spark, tmp_path):
    start = datetime(2025, 2, 1)
    rows = [
        line(invoice_date=start + timedelta(minutes=37 * n % 2000)) for n in range(2000)
    ]
    rows += [line()] * 2000 + [line(invoice_date=None)]
    write_table(tmp_path, "silver_lines", rows, files=2)
    source = str(tmp_path / "silver_lines.parquet")
    target = tmp_path / "by_month"
    for _ in range(2):
        assert (
            compact_by_month(spark, source, str(target), max_rows_per_file=1000).count()
            == 4001
        )
    part_files = (target / "sale_month=2025-02-01").glob("*.parquet")
    times_per_file = [
        pq.read_table(path)["invoice_date"].to_pylist() for path in part_files
    ]
    assert len(times_per_file) == 5
    assert all(
        700 < len(times) < 900 and times == sorted(times) for times in times_per_file
    )


@pytest.mark.parametrize(
    "target", ["silver_lines.parquet/", "silver_lines.parquet/new", "."]
)
def test_compaction_rejects_target_overlapping_source(spark, tmp_path, target):
    write_table(tmp_path, "silver_lines", [line()])
    with pytest.raises(ConfigError):
        compact_by_month(
            spark, f"file:{tmp_path}/silver_lines.parquet", f"{tmp_path}/{target}"
        )


def test_compaction_rejects_target_with_unrelated_data(spark, tmp_path):
    for table in ("silver_lines", "bronze_typed"):
        write_table(tmp_path, table, [line()])
    source, target = (
        f"{tmp_path}/{table}.parquet" for table in ("silver_lines", "bronze_typed")
    )
    with pytest.raises(ConfigError, match="something other"):
        compact_by_month(spark, source, target)


def test_batch_table_reads_from_compacted_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "MERGE_EVERY", 3)
    table = batch_table.BatchTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
    )
    for batch_id in sorted([*range(13), 8]):
        table.append(
            create_local_dataframe(spark, [(batch_id % 2, batch_id)], KEY_VALUE_SCHEMA),
            batch_id,
        )
    input_dirs = {Path(path).parents[1].name for path in table.read().inputFiles()}
    assert input_dirs == {"merged=0to8", "merged=9to11", "batch=12"}
    (tmp_path / "merged=9to11" / "_SUCCESS").unlink()
    for start, stop in ((0, 13), (0, 8), (8, 9)):
        values = sorted(row.value for row in table.read(start, stop).collect())
        assert values == list(range(start, stop))
