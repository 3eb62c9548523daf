"""Test type casting, cleaning rules and deduplication. The malformed values are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import create_map, lit

from tests.building import DAY_1, DAY_2, create_df, line, make_text_line
from tests.comparing import assert_same_rows
from tillhouse import CleaningRules, ConfigError, Constraint
from tillhouse.operators import cleaning

PARSING_CASES = {
    "quantity": {
        "2": 2,
        " +007 ": 7,
        "-1.5": -1,
        ".5": 0,
        "0.99999999999999999999999": 0,
        "-2147483648.9": -(2**31),
        **dict.fromkeys(["2147483648", "2e1", "1,200", "3 pcs", "1.2.3", "٣", ".", ""]),
    },
    "unit_price": {
        " 2.50 ": 2.5,
        ".75": 0.75,
        "1.25e1": 12.5,
        "NaN": math.nan,
        "-Infinity": -math.inf,
        **dict.fromkeys(["2,50", "¤2", "3d", "0x1p3", "1e", ""]),
    },
    "invoice_date": {
        "12/1/2010 8:26": datetime(2010, 12, 1, 8, 26),
        "03/09/2025 02:30": datetime(2025, 3, 9, 2, 30),
        "2/29/2024 0:00": datetime(2024, 2, 29),
        **dict.fromkeys(
            ["2/29/2025 0:00", "13/1/2025 8:26", "1/1/2025 24:00", "1/1/25 8:26"]
        ),
        **dict.fromkeys(
            ["1/1/2025 8:26 ", "1/1/2025 8:26\n", "1/1/2025 8:26:00", "1/1/2025"]
        ),
        "2025-01-01 08:26:00": None,
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("column", PARSING_CASES)
def test_strings_are_parsed_strictly_without_raising(
    spark, session_settings, column, ansi
):
    session_settings(
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    rows = [
        make_text_line(description=text, **{column: text})
        for text in PARSING_CASES[column]
    ]
    typed_df = cleaning.standardize(create_df(spark, "bronze_lines", rows))
    assert_same_rows(
        typed_df.select("description", column).collect(), PARSING_CASES[column].items()
    )


def test_inferred_types_are_cast_to_standard_schema(spark):
    drifted_df = spark.sql(
        "SELECT 536 AS invoice_no, 2.9D AS quantity, 3 AS unit_price,"
        " 17850000000.0D AS customer_id, TIMESTAMP'2025-01-02 03:04:05' AS invoice_date"
    )
    typed_df = cleaning.standardize(drifted_df, customer_id_as_text=True)
    assert typed_df.first() == (
        "536",
        2,
        3.0,
        "17850000000",
        datetime(2025, 1, 2, 3, 4, 5),
        6.0,
    )


def test_rules_allow_null_customers_and_zero_or_nan_prices(spark):
    valid_rows = [
        make_text_line(customer_id=None),
        make_text_line(unit_price="0"),
        make_text_line(unit_price="NaN"),
    ]
    invalid_rows = [
        make_text_line(quantity="0"),
        make_text_line(invoice_date=None),
        make_text_line(unit_price="ask"),
    ]
    silver_df = cleaning.clean(
        create_df(spark, "bronze_lines", valid_rows + invalid_rows).drop("description")
    )
    assert_same_rows(
        silver_df.select("total_price").collect(), [(7.5,), (0.0,), (math.nan,)]
    )


def test_deduplication_keeps_same_complete_row_regardless_of_partitioning(spark):
    variants = [(None, "A"), ("b", "A"), ("a", "Z"), ("a", "Y")]
    duplicates = [
        line(description=name, country=country, customer_id=None)
        for name, country in variants
    ]
    bronze_df = create_df(
        spark, "bronze_typed", duplicates + [line(ingest_date=DAY_2, customer_id=None)]
    )
    for n_partitions in (1, 5):
        silver_df = cleaning.clean(bronze_df.repartition(n_partitions))
        assert_same_rows(
            silver_df.select("ingest_date", "description", "country").collect(),
            [(DAY_1, "a", "Y"), (DAY_2, "FELT HAT", "Marenza")],
        )


def test_extra_columns_pass_through(spark):
    extra_columns = {"till.no": lit(4), "tags": create_map(lit("gift"), lit(True))}
    silver_df = cleaning.clean(
        create_df(spark, "bronze_typed", [line(), line()]).withColumns(extra_columns)
    )
    assert silver_df.columns[-3:] == ["till.no", "tags", "total_price"]
    assert [row[-3:] for row in silver_df.collect()] == [(4, {"gift": True}, 7.5)]


@pytest.mark.parametrize(
    "rules",
    [
        CleaningRules(required=("till_no",)),
        CleaningRules(constraints=(Constraint("country", "gt", 0),)),
    ],
)
def test_rejects_rules_incompatible_with_schema(spark, rules):
    with pytest.raises(ConfigError):
        cleaning.clean(create_df(spark, "bronze_typed", [line()]), rules)
