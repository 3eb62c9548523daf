"""Tests comparing each query with its reference SQL on sample, edge-case and empty tables."""

from importlib.resources import files

import pytest

from tests.comparing import assert_matches_sql
from tillhouse.catalogue import PACKAGES, QUERIES, discover_queries
from tillhouse.sources.sql_files import load_sql

# Maps query name to package for queries that have a reference SQL file.
QUERIES_WITH_SQL = {
    name: package
    for package in PACKAGES
    for name in discover_queries(package)
    if (files(f"tillhouse.{package}") / "sql" / f"{name}.sql").is_file()
}

NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def check(spark, query_name: str, data_dir: str) -> None:
    actual_df = QUERIES[query_name](spark, data_dir)
    assert_matches_sql(
        actual_df, load_sql(QUERIES_WITH_SQL[query_name], query_name), data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
