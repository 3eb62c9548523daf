"""Test CSV ingestion into the bronze layer. All records, including malformed ones, are synthetic."""

import csv
import itertools
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col

from tests.building import DAY_1, DAY_2, write_raw_csv, get_file_mtimes, create_df
from tillhouse.functions.csv_text import line_class
from tillhouse.plans import run_bronze
from tillhouse.schema import CSV_HEADER, LINE_COLUMNS

RECORD = '41,K1,"BELT 32"" SLIM, S\\M",2,2025-02-14 09:05:00,2.5,,Île'
SHORT_TEXTS = [
    "".join(letters)
    for size in range(1, 7)
    for letters in itertools.product('a," \\', repeat=size)
]


def parse_strict_csv(text: str) -> list[str] | None:
    """Parse a line with Python's CSV reader, returning ``None`` if its quoting is malformed."""
    try:
        return next(csv.reader([text], strict=True))
    except csv.Error:
        return None


def expected_row(text: str) -> tuple | None:
    """Parse a row, closing any open quote. Return ``None`` for ambiguous text after a closing quote."""
    fields = parse_strict_csv(text) or parse_strict_csv(text + '"')
    return fields and tuple(field or None for field in (fields + [""] * 8)[:8])


def create_csv_lines_df(spark, texts: list[str]):
    rows = [
        {
            "file_name": "a.csv",
            "line_no": line_no,
            "line_text": text,
            "ingest_date": DAY_1,
        }
        for line_no, text in enumerate([CSV_HEADER, *texts], start=1)
    ]
    return create_df(spark, "csv_lines", rows)


def test_line_classification_matches_python_csv_parser(spark):
    def get_expected_class(text: str) -> str:
        if not text.strip():
            return "blank"
        if (fields := parse_strict_csv(text)) is None:
            return "bad_quote"
        return "good" if len(fields) == 8 else "short" if len(fields) < 8 else "long"

    texts = [prefix + text for text in SHORT_TEXTS for prefix in ("", ",,,,,,")]
    classified_df = create_csv_lines_df(spark, texts).select(
        "line_text", line_class(col("line_text"))
    )
    assert [
        (text, label)
        for text, label in classified_df.collect()
        if label != get_expected_class(text)
    ] == []


def test_accepts_quoted_header(spark, lake):
    write_raw_csv(
        lake, DAY_1, RECORD, header='"' + CSV_HEADER.replace(",", '","') + '"'
    )
    assert run_bronze(spark, lake, DAY_1) == 1


def test_rerun_overwrites_only_its_date_partition(spark, lake):
    lake = replace(lake, inferred_columns=())
    for day in (DAY_1, DAY_2):
        write_raw_csv(lake, day, RECORD, "", RECORD)
        assert run_bronze(spark, lake, day) == 2
    original_mtimes = get_file_mtimes(lake.run_path("bronze", DAY_1))
    write_raw_csv(lake, DAY_2, RECORD)
    run_bronze(spark, lake, DAY_2.isoformat())
    assert get_file_mtimes(lake.run_path("bronze", DAY_1)) == original_mtimes
    assert spark.read.parquet(lake.run_path("bronze", DAY_2)).collect() == [
        (
            "41",
            "K1",
            'BELT 32" SLIM, S\\M',
            "2",
            "2025-02-14 09:05:00",
            "2.5",
            None,
            "Île",
        )
    ]


def test_schema_inference_uses_all_values_across_files(spark, lake):
    lake = replace(lake, inferred_columns=LINE_COLUMNS)
    write_raw_csv(lake, DAY_1, "41,20012,,2,2025-02-14 09:05:00,3,7,1", name="a.csv")
    write_raw_csv(lake, DAY_1, '42,20012D,,1.5,,4,9000000000,"1,200"', name="b.csv")
    run_bronze(spark, lake, DAY_1)
    bronze_df = spark.read.parquet(lake.run_path("bronze", DAY_1))
    expected_types = "int string string double timestamp_ntz int bigint string"
    assert [dtype for _, dtype in bronze_df.dtypes] == expected_types.split()


def test_rejects_unexpected_columns_unless_configured(spark, lake):
    header = ("Till No.", "InvoiceDate", "InvoiceNo")
    write_raw_csv(lake, DAY_1, "4,2/14/2025 9:05,41", header=",".join(header))
    with pytest.raises(Py4JJavaError, match="CSV header"):
        run_bronze(spark, lake, DAY_1)
    run_bronze(
        spark, replace(lake, header=header, inferred_columns=("Till No.",)), DAY_1
    )
    bronze_row = spark.read.parquet(lake.run_path("bronze", DAY_1)).first()
    assert bronze_row.asDict() == {
        "Till No.": 4,
        "invoice_date": "2/14/2025 9:05",
        "invoice_no": "41",
    }
