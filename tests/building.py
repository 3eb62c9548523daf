"""Helpers for building small test tables. All rows are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse import LakeConfig
from tillhouse.schema import CSV_HEADER, LINE_COLUMNS

DAY_1 = date(2025, 3, 1)
DAY_2 = date(2025, 4, 1)
DAY_3 = date(2025, 5, 1)

_TEXT = pa.string()
_LONG = pa.int64()
_REAL = pa.float64()
_TIME = pa.timestamp("us")
_TEXT_LINE = dict.fromkeys(LINE_COLUMNS, _TEXT) | {"ingest_date": pa.date32()}
_TYPED_LINE = _TEXT_LINE | {
    "quantity": pa.int32(),
    "invoice_date": _TIME,
    "unit_price": _REAL,
    "customer_id": _LONG,
}
_BOUNDS = {
    "min_value": _REAL,
    "strict_min": pa.bool_(),
    "max_value": _REAL,
    "strict_max": pa.bool_(),
}

SCHEMAS = {
    "bronze_lines": _TEXT_LINE,
    "bronze_typed": _TYPED_LINE,
    "silver_lines": _TYPED_LINE | {"total_price": _REAL},
    "csv_lines": {
        "file_name": _TEXT,
        "line_no": _LONG,
        "line_text": _TEXT,
        "ingest_date": pa.date32(),
    },
    "job_logs": {
        "attempt_id": _LONG,
        "line_no": _LONG,
        "dataset": _TEXT,
        "logged_at": _TIME,
        "log_text": _TEXT,
    },
    "erasure_requests": {"customer_id": _LONG, "requested_on": pa.date32()},
    "quality_reports": {
        "report_path": _TEXT,
        "written_at": _TIME,
        "report_text": _TEXT,
    },
    "rule_sets": {
        "rule_set": _TEXT,
        "drop_if_null": pa.list_(_TEXT),
        "numeric_constraints": pa.list_(
            pa.struct({"col_name": _TEXT, "op": _TEXT, "threshold": _REAL})
        ),
        "dedup_keys": pa.list_(_TEXT),
    },
    "quality_suites": {
        "suite_name": _TEXT,
        "check_no": _LONG,
        "expectation_type": _TEXT,
        "kwargs": pa.struct({"col_name": _TEXT} | _BOUNDS),
    },
}


def line(**overrides) -> dict:
    """Build a typed sales line from valid defaults and the given overrides."""
    row = {
        "invoice_no": "900",
        "stock_code": "K1",
        "description": "FELT HAT",
        "quantity": 3,
        "invoice_date": datetime(2025, 2, 14, 9, 5),
        "unit_price": 2.5,
        "customer_id": 7,
        "country": "Marenza",
        "ingest_date": DAY_1,
    } | overrides
    can_compute_total = None not in (row["quantity"], row["unit_price"])
    return {
        "total_price": (
            row["quantity"] * row["unit_price"] if can_compute_total else None
        )
    } | row


def make_text_line(**overrides) -> dict:
    """Build the default sales line with raw string values and the given overrides."""
    raw_values = {
        "quantity": "3",
        "invoice_date": "2/14/2025 9:05",
        "unit_price": "2.5",
        "customer_id": "7",
    }
    return line() | raw_values | overrides


def create_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = pa.schema(SCHEMAS[table])
    spark_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema), spark_schema)


def write_table(data_dir: Path, table: str, rows: list[dict], files: int = 1) -> None:
    """Append the rows to ``<data_dir>/<table>.parquet`` as new part files."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    existing_file_count = len(list(table_dir.iterdir()))
    for file_idx in range(files):
        part = pa.Table.from_pylist(rows[file_idx::files], pa.schema(SCHEMAS[table]))
        pq.write_table(
            part, table_dir / f"part-{existing_file_count + file_idx}.parquet"
        )


def write_raw_csv(
    config: LakeConfig,
    run_date: date,
    *records: str,
    name: str = "sales.csv",
    header: str = CSV_HEADER,
    line_end: str = "\r\n",
) -> None:
    """Write a CSV file to the raw layer, with CRLF line endings by default."""
    run_dir = Path(config.run_path("raw", run_date))
    run_dir.mkdir(parents=True, exist_ok=True)
    (run_dir / name).write_bytes(
        "".join(text + line_end for text in (header, *records)).encode()
    )


def get_file_mtimes(path: str | Path) -> dict[str, int]:
    """Map each file to its modification time, for checking that a directory is unchanged."""
    return {
        str(entry): entry.stat().st_mtime_ns
        for entry in Path(path).rglob("*")
        if entry.is_file()
    }
