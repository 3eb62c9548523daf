"""Helpers for comparing query results against independent reference implementations."""

import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

TABLES = (
    "erasure_requests",
    "silver_lines",
    "bronze_typed",
    "bronze_lines",
    "csv_lines",
    "job_logs",
    "quality_reports",
    "rule_sets",
    "quality_suites",
)

# Maps each Spark type in the results to its DuckDB equivalent.
SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def connect(data_dir: str):
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, ignoring row order."""
    connection = connect(data_dir)
    expected_schema = [
        row[:2] for row in connection.execute(f"DESCRIBE {sql}").fetchall()
    ]
    assert [
        (name, SQL_TYPES[dtype]) for name, dtype in result_df.dtypes
    ] == expected_schema
    assert_same_rows(result_df.collect(), connection.execute(sql).fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert multiset equality, allowing float error from summation order. NaN equals NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def exact_pagerank(edges: list[tuple]) -> dict:
    """Compute PageRank on a weighted, undirected graph by solving the linear system directly."""
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] = weights[
            node_index[dst], node_index[src]
        ] = weight
    coefficients = np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(node_index), 0.15 / len(node_index))
    )
    return dict(zip(node_index, scores, strict=True))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-8)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]
