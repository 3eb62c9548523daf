"""Test sketches, sampling and centrality scores against exact results."""

import math

import pytest
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    floor,
    lit,
    nullif,
    sequence,
    sqrt,
    when,
)

from tests.building import create_df, line
from tests.comparing import assert_same_rows, connect
from tillhouse.analytics import customers, queries, sketches
from tillhouse.sources.sql_files import expand_sql
from tillhouse.sources.tables import read_table


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write a table with enough distinct invoices, customers and products to fill every sketch."""
    output_dir = tmp_path_factory.mktemp("crowded")
    n = col("n")
    stock_code = (
        when(n % 2 == 0, n % 3)
        .when(n % 4 == 1, 1000 + n)
        .otherwise(floor(sqrt(n % 4001)))
    )
    column_overrides = {
        "invoice_no": floor(n / 2).cast("string"),
        "stock_code": stock_code.cast("string"),
        "customer_id": nullif(n % 70_001 * 2**33, lit(0)),
        "country": when(n % 10 == 0, "Ostrevia").otherwise("Marenza"),
        "unit_price": n * n % 9973 / 4,
        "ingest_date": date_add("ingest_date", (n % 5).cast("int")),
    }
    template_df = create_df(spark, "silver_lines", [line()])
    exploded_df = template_df.withColumn(
        "n", explode(sequence(lit(1).cast("bigint"), lit(160_000)))
    )
    high_cardinality_df = exploded_df.withColumns(column_overrides).drop("n")
    high_cardinality_df.repartition(6).write.parquet(
        f"{output_dir}/silver_lines.parquet"
    )
    return str(output_dir)


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir: str, statement: str) -> list[tuple]:
    query = expand_sql("WITH sales AS {{ operators.sales }} ") + statement
    return connect(data_dir).execute(query).fetchall()


def test_estimates_are_unaffected_by_duplicates_and_partitioning(spark, crowded_dir):
    silver_df = read_table(spark, crowded_dir, "silver_lines")
    baseline_df, duplicated_df = map(
        sketches.country_estimates, (silver_df.coalesce(1), silver_df.union(silver_df))
    )
    assert_same_rows(
        baseline_df.drop("revenue").collect(), duplicated_df.drop("revenue").collect()
    )
