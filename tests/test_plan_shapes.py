"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.building import DAY_1, create_df, line
from tillhouse.functions.dates import matches_day_keys
from tillhouse.operators import graphs
from tillhouse.plans.history import LineHistory
from tillhouse.sources.tables import read_table


@pytest.fixture
def plan(capsys, session_settings):
    """Provide a function that returns a DataFrame's physical plan as text."""
    session_settings({"spark.sql.maxMetadataStringLength": 2000})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_merge_prunes_unaffected_month_partitions(spark, tmp_path, plan):
    lines_df = create_df(spark, "silver_lines", [line(ingest_date=DAY_1)])
    history = LineHistory(spark, str(tmp_path), lines_df.schema)
    for _ in range(2):
        history.merge(lines_df)
    plan_text = plan(history.table.read().filter(matches_day_keys([20250214])))
    partition_filters = re.findall(r"PartitionFilters: \[(.*?)\]", plan_text)
    assert partition_filters
    assert all("= 202502" in filters for filters in partition_filters)


def test_pagerank_iterations_do_not_broadcast(spark, plan, monkeypatch):
    iteration_plans = []
    original_materialize = graphs.materialize_measured

    def record_and_materialize(state_df: DataFrame, label: str, **metrics):
        iteration_plans.append(plan(state_df).partition("InMemoryRelation"))
        return original_materialize(state_df, label, **metrics)

    monkeypatch.setattr(graphs, "materialize_measured", record_and_materialize)
    graphs.pagerank(
        spark.range(4).selectExpr("id AS node", "id + 1 AS other", "id + 1 AS weight")
    )
    assert len(iteration_plans) > 1
    assert all(
        cache_node and "Broadcast" not in uncached_plan
        for uncached_plan, cache_node, _ in iteration_plans
    )
