"""Tests comparing skew-resistant operators with brute force on their small and large code paths."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tests.comparing import assert_same_rows, exact_pagerank
from tillhouse.errors import ConvergenceError
from tillhouse.operators import graphs
from tillhouse.operators.joins import Lookup
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.operators.running import with_previous_value, with_running_totals
from tillhouse.sources.tables import create_local_dataframe


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return 600 rows dominated by one hot key, including null keys and null weights."""
    rng = Random(0)
    keys = ["hot"] * 12 + [None, None, "a", "z"]
    rows = [(rng.choice(keys), n, rng.choice([None] * 40 + [1, 5])) for n in range(600)]
    return create_local_dataframe(spark, rows, "name string, step int, weight int")


@pytest.mark.usefixtures("either_size")
def test_running_totals_match_native_window(skewed):
    group_window = Window.partitionBy("name")
    preceding_window = group_window.orderBy(desc("step")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_total = coalesce(F.sum("weight").over(preceding_window), lit(0))
    expected_df = skewed.select(
        "*", preceding_total, F.sum("weight").over(group_window)
    )
    actual_df = with_running_totals(skewed, ["name"], [desc("step")], w=col("weight"))
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.usefixtures("either_size")
def test_previous_value_carries_across_partitions_but_not_groups(skewed):
    value = when(col("step") % 200 < 8, col("step"))
    preceding_window = (
        Window.partitionBy("name")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select("*", F.max(value).over(preceding_window))
    actual_df = with_previous_value(skewed, ["name"], ["step"], value, "latest")
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_native_join(spark, skewed, how):
    tags = [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    lookup_df = create_local_dataframe(spark, tags, "name string, tag int")
    joined_df = Lookup(lookup_df, "name").join(skewed, how)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "name", how).collect())


@pytest.mark.usefixtures("as_if_large")
def test_lookup_spreads_identical_hot_key_rows_across_partitions(spark):
    facts_df = spark.range(8000, numPartitions=32).select((col("id") * 0).alias("key"))
    joined_df = Lookup(spark.range(5).toDF("key"), "key").join(facts_df)
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 8000 / 3


def create_baskets_df(spark, baskets: list[list[int]]):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_local_dataframe(spark, rows, "basket int, item int")


def count_itemsets(baskets: list[list[int]], size: int) -> Counter:
    return Counter(
        itemset
        for items in baskets
        for itemset in combinations(sorted(set(items)), size)
    )


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_PASSES", 25)
    chain = [(n, n + 1) for n in range(1000)]
    star = [(2000, n) for n in range(2000, 2300)]
    edges_df = create_local_dataframe(
        spark, chain + star + [(5000, 5000)], "node int, other int"
    )
    components = graphs.connected_components(edges_df).groupBy("component")
    actual = (
        components.agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
        .collect()
    )
    assert sorted(actual) == [(0, 1000, 1001), (2000, 2299, 300), (5000, 5000, 1)]


def test_connected_components_converges_in_two_iterations_on_star_graph(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "MAX_PASSES", 2)
    edges_df = create_local_dataframe(
        spark, [(0, n) for n in range(1, 5000)], "node int, other int"
    )
    [component] = (
        graphs.connected_components(edges_df).groupBy("component").count().collect()
    )
    assert component["count"] == 5000


@pytest.mark.usefixtures("either_size")
def test_pagerank_matches_exact_solution_on_star_path_and_pair(spark):
    edges = [(0, n, 1 + n % 3) for n in range(1, 70)] + [
        (80, 81, 9),
        (81, 82, 1),
        (82, 83, 4),
    ]
    edges += [(90, 91, 3), (1, 2, 5)]
    ranked = graphs.pagerank(
        create_local_dataframe(spark, edges, "node int, other int, weight int")
    ).collect()
    assert {row.node: row.score for row in ranked} == pytest.approx(
        exact_pagerank(edges), rel=1e-8
    )
    assert max(row.neighbours for row in ranked) == 69


def test_pagerank_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_PASSES", 1)
    edges_df = create_local_dataframe(
        spark, [(0, 1, 1), (1, 2, 5)], "node int, other int, weight int"
    )
    with pytest.raises(ConvergenceError):
        graphs.pagerank(edges_df)


def test_run_in_parallel_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda n: results.append(6 // n), [0, 1, 2], at_once=1)
    assert results == [6, 3]


def test_large_lookup_joins_on_struct_key_with_non_nullable_fields(spark, as_if_large):
    def create_keys_df(num_rows: int):
        return spark.range(num_rows).select(
            struct(least("id", lit(2)).alias("n")).alias("key")
        )

    lookup = Lookup(create_keys_df(3).withColumn("value", col("key.n") * 10), "key")
    assert dict(
        lookup.join(create_keys_df(100)).groupBy("value").count().collect()
    ) == {0: 1, 10: 1, 20: 98}
