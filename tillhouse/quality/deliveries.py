"""Profile and audit each delivery, and detect changes from earlier deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    equal_null,
    explode,
    inline,
    isnotnull,
    lag,
    least,
    length,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)

from tillhouse.functions.csv_text import LINE_CLASSES, line_class, strip_line_ending
from tillhouse.functions.dates import sale_day
from tillhouse.functions.money import sum_finite, line_value
from tillhouse.functions.ordering import most_frequent
from tillhouse.operators.cleaning import deduplicate
from tillhouse.operators.joins import Lookup
from tillhouse.schema import CSV_HEADER, LINE_COLUMNS, LINE_KEY
from tillhouse.sources.tables import create_local_dataframe

DRIFT_COLUMNS = ("country", "stock_code", "customer_id", "quantity")


def malformed_lines(csv_lines: DataFrame) -> DataFrame:
    """Return data lines with invalid quoting or the wrong field count, with their line class."""
    return _classify_lines(csv_lines).filter(
        col("line_class").isin("bad_quote", "short", "long")
    )


def audit_files(csv_lines: DataFrame) -> DataFrame:
    """Check each file for the expected header and count its lines by class."""
    is_header = (col("line_no") == 1) & col("line_text").isin(
        CSV_HEADER, CSV_HEADER + "\r"
    )
    class_col = col("line_class")
    counts = [
        count_if(class_col == name).alias(f"{name}_lines") for name in LINE_CLASSES
    ]
    by_file = _classify_lines(csv_lines).groupBy("file_name")
    return by_file.agg(bool_or(is_header).alias("header_ok"), *counts)


def column_profile(
    text_bronze: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Profile nulls, blanks, padding, distinct values and the mode per run date and column."""
    value, row_count = col("value"), col("rows")
    is_blank = trim(value) == ""

    def row_count_if(condition: Column) -> Column:
        return when(condition, row_count).otherwise(0)

    return (
        _value_counts(text_bronze, columns)
        .groupBy("ingest_date", "col_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(row_count_if(value.isNull())).alias("null_count"),
            F.sum(row_count_if(is_blank)).alias("blank_count"),
            F.sum(row_count_if(~is_blank & (trim(value) != value))).alias(
                "padded_count"
            ),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent(value, row_count).alias("top_value"),
            F.max(row_count_if(value.isNotNull())).alias("top_count"),
        )
    )


def drift(lines: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """Measure each column's drift from the previous run date as total variation distance.

    Each value's share is emitted for both its own run date and the next, so one aggregation
    aligns the two distributions. Null is treated as a regular value.
    """
    calendar = _build_run_calendar(lines)
    share = col("rows") / col("run_rows")
    zero = lit(0.0)

    def pack_shares(
        date_col: str, prev_date_col: str, current: Column, previous: Column
    ) -> Column:
        dates = col(date_col).alias("ingest_date"), col(prev_date_col).alias(
            "previous_date"
        )
        return struct(*dates, current.alias("now"), previous.alias("before"))

    share_structs = array(
        pack_shares("ingest_date", "previous_date", share, zero),
        pack_shares("next_date", "ingest_date", zero, share),
    )
    return (
        _value_counts(lines, columns)
        .join(calendar, "ingest_date")
        .select("col_name", "value", inline(share_structs))
        .dropna(subset=["ingest_date", "previous_date"])
        .groupBy("ingest_date", "col_name", "previous_date", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .groupBy("ingest_date", "col_name", "previous_date")
        .agg(
            least(F.sum(F.abs(col("now") - col("before"))) / 2, lit(1.0)).alias(
                "distance"
            ),
            count_if(col("before") == 0).alias("new_values"),
            count_if(col("now") == 0).alias("lost_values"),
        )
    )


def overlap(silver: DataFrame) -> DataFrame:
    """Count distinct re-sent, new, late-arriving and future-dated lines per run date."""
    run_date = col("ingest_date")
    sale_date = col("day")
    is_new = run_date == col("first_run")
    return (
        silver.groupBy(*LINE_KEY)
        .agg(collect_set("ingest_date").alias("runs"))
        .select(
            sale_day().alias("day"),
            array_min("runs").alias("first_run"),
            explode("runs").alias("ingest_date"),
        )
        .join(_build_run_calendar(silver), "ingest_date")
        .groupBy("ingest_date")
        .agg(
            count("*").alias("lines"),
            count_if(~is_new).alias("resent_lines"),
            count_if(is_new).alias("new_lines"),
            count_if(is_new & (sale_date < col("previous_date"))).alias("late_lines"),
            count_if(is_new & (sale_date > run_date)).alias("future_lines"),
            F.max(when(is_new, datediff(run_date, sale_date))).alias("max_delay_days"),
        )
    )


def corrections(silver: DataFrame) -> DataFrame:
    """Return a change feed of lines re-sent with a different description or country.

    Re-sent lines are rare, so candidates are found by shuffling only key hashes. They are then
    compared on the full key, so hash collisions do not affect the result. Each window partition
    holds one row per run date.
    """
    lines = silver.select(
        *LINE_COLUMNS, "ingest_date", xxhash64(*LINE_KEY).alias("key_hash")
    )
    is_resent = (F.min("ingest_date") < F.max("ingest_date")).alias("resent")
    resent_hashes = (
        lines.groupBy("key_hash").agg(is_resent).filter("resent").drop("resent")
    )
    candidates = (
        Lookup(resent_hashes, "key_hash").join(lines, "left_semi").drop("key_hash")
    )

    tracked_columns = ("ingest_date", "description", "country")
    window = Window.partitionBy(*LINE_KEY).orderBy("ingest_date")
    lag_columns = [
        lag(name).over(window).alias(f"previous_{name}") for name in tracked_columns
    ]
    same_description = equal_null("description", "previous_description")
    same_country = equal_null("country", "previous_country")
    return (
        deduplicate(candidates, [*LINE_KEY, "ingest_date"])
        .select(*LINE_KEY, *tracked_columns, *lag_columns)
        .filter(isnotnull("previous_ingest_date") & ~(same_description & same_country))
    )


def stored_totals(silver: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Reconcile ``total_price`` with the computed line value, summarized by run date and finding.

    The quality gate only checks that totals are non-negative. ``unnoticed`` counts the incorrect
    totals that pass the gate and would affect downstream sums of the stored column.
    """
    stored = col("total_price")
    expected = line_value()
    finding = (
        when(
            stored.eqNullSafe(expected) | (F.abs(stored - expected) <= tolerance),
            "correct",
        )
        .when(stored.isNull(), "missing")
        .when(expected.isNull(), "unverifiable")
        .when(F.abs(stored + expected) <= tolerance, "wrong_sign")
        .otherwise("wrong_amount")
    )
    is_undetected = (col("finding") != "correct") & (stored.isNull() | (stored >= 0))
    return (
        silver.withColumn("finding", finding)
        .groupBy("ingest_date", "finding")
        .agg(
            count("*").alias("lines"),
            count_if(is_undetected).alias("unnoticed"),
            sum_finite(stored).alias("stored_amount"),
            sum_finite(expected).alias("due_amount"),
        )
    )


def _classify_lines(csv_lines: DataFrame) -> DataFrame:
    data_line_class = line_class(strip_line_ending(col("line_text")))
    return csv_lines.withColumn(
        "line_class", when(col("line_no") != 1, data_line_class)
    )


def _value_counts(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per run date, ``col_name`` and ``value`` in one scan."""
    strings_df = lines.select(
        "ingest_date", *(col(name).cast("string") for name in columns)
    )
    unpivoted_df = strings_df.unpivot("ingest_date", list(columns), "col_name", "value")
    return unpivoted_df.groupBy("ingest_date", "col_name", "value").agg(
        count("*").alias("rows")
    )


def _build_run_calendar(lines: DataFrame) -> DataFrame:
    """Return each run date with its row count and the previous and next run dates.

    The result has at most one row per calendar day, so it is safe to broadcast.
    """
    row_counts = dict(sorted(lines.groupBy("ingest_date").count().collect()))
    padded_dates = [None, *row_counts, None]
    rows = list(
        zip(
            padded_dates,
            row_counts,
            padded_dates[2:],
            row_counts.values(),
            strict=False,
        )
    )
    schema = "previous_date date, ingest_date date, next_date date, run_rows bigint"
    return broadcast(create_local_dataframe(lines.sparkSession, rows, schema))
