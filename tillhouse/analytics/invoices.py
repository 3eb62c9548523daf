"""Invoice-level analytics. Lines are never collected per invoice, so invoices can be any size."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.money import line_value, revenue, round_to_cents
from tillhouse.functions.ordering import most_frequent
from tillhouse.operators.joins import Lookup
from tillhouse.operators.running import with_previous_value
from tillhouse.operators.sales import filter_customer_sales, sales
from tillhouse.sources.scratch import materialize

# A booking is one customer's part of an invoice, and its content is its set of distinct lines.
_BOOKING_KEYS = ("customer_id", "invoice_no")
_CONTENT_COLUMNS = ("stock_code", "quantity", "unit_price")
_SORT_COLUMNS = ("booked_at", "invoice_no")
_FINGERPRINT_COLUMNS = ("print_1", "print_2")


def invoice_totals(silver: DataFrame) -> DataFrame:
    """Return one row per invoice with its order time, customer, country and totals.

    ``consistent`` is true when all lines have the same country and customer, or the same country
    and no customer.
    """
    grouping_sets = [["invoice_no", "country"], ["invoice_no", "stock_code"]]
    subtotals_df = (
        sales(silver)
        .groupingSets(grouping_sets, "invoice_no", "country", "stock_code")
        .agg(
            F.min("invoice_date").alias("ordered_at"),
            F.min("customer_id").alias("least_id"),
            F.max("customer_id").alias("greatest_id"),
            bool_or(isnull("customer_id")).alias("has_guest"),
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_value()).alias("value"),
        )
    )
    has_one_customer = (F.min("least_id") == F.max("greatest_id")) & ~bool_or(
        "has_guest"
    )
    is_guest_only = F.min("least_id").isNull()

    def sum_country_subtotals(column: str) -> Column:
        return F.sum(when(isnotnull("country"), col(column)))

    return subtotals_df.groupBy("invoice_no").agg(
        F.min("ordered_at").alias("ordered_at"),
        F.min("least_id").alias("customer_id"),
        most_frequent(col("country"), col("lines")).alias("country"),
        sum_country_subtotals("lines").alias("lines"),
        count("stock_code").alias("products"),
        sum_country_subtotals("units").alias("units"),
        round_to_cents(sum_country_subtotals("value")).alias("revenue"),
        ((count("country") == 1) & (is_guest_only | has_one_customer)).alias(
            "consistent"
        ),
    )


def rebooked(silver: DataFrame, within: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Find bookings that duplicate one made by the same customer at most ``within`` earlier.

    Bookings are compared by line count and an order-independent 128-bit fingerprint of their
    distinct lines.
    """
    bookings_df = _aggregate_bookings(_fingerprint_booking_lines(silver))
    match_keys = ["customer_id", "lines", *_FINGERPRINT_COLUMNS]
    lagged_df = with_previous_value(
        bookings_df, match_keys, _SORT_COLUMNS, struct(*_SORT_COLUMNS), "previous"
    )
    return lagged_df.filter(
        col("booked_at") <= col("previous.booked_at") + within
    ).select(
        "customer_id",
        "invoice_no",
        "booked_at",
        col("previous.invoice_no").alias("previous_invoice_no"),
        "lines",
        "amount",
    )


def amended(
    silver: DataFrame, within: timedelta = timedelta(days=1), min_shared_lines: int = 3
) -> DataFrame:
    """Find repeats of a customer's recent booking with one line added, removed or replaced.

    The earlier booking was probably corrected without being cancelled. Each booking's blocking
    keys are its full fingerprint and its leave-one-out fingerprints. Bookings that differ by at
    most one line share a key, which avoids an all-pairs comparison. A booking whose latest match
    is an exact duplicate is excluded, since ``rebooked`` handles that case.
    """
    lines_df = materialize(_fingerprint_booking_lines(silver), "booked-lines")
    line_count = col("lines")
    previous = col("previous")
    booking_lookup = Lookup(
        _aggregate_bookings(lines_df).filter(line_count >= min_shared_lines),
        *_BOOKING_KEYS,
    )
    booking_lines_df = booking_lookup.join(
        lines_df.select(*_BOOKING_KEYS, struct(*_FINGERPRINT_COLUMNS).alias("line"))
    )
    leave_one_out_hashes = [
        col(name).bitwiseXOR(col("line")[name]).alias(name)
        for name in _FINGERPRINT_COLUMNS
    ]
    candidates_df = booking_lookup.table.withColumn(
        "shared", struct(*_FINGERPRINT_COLUMNS)
    ).unionByName(
        booking_lines_df.filter(line_count > min_shared_lines)
        .withColumn("shared", struct(*leave_one_out_hashes))
        .drop("line")
    )
    booking = struct(*_SORT_COLUMNS, "lines", "amount", *_FINGERPRINT_COLUMNS)
    change_type = (
        when(line_count > previous["lines"], "added")
        .when(line_count < previous["lines"], "removed")
        .otherwise("replaced")
    )
    return (
        with_previous_value(
            candidates_df, ["customer_id", "shared"], _SORT_COLUMNS, booking, "previous"
        )
        .filter(col("booked_at") <= previous["booked_at"] + within)
        .groupBy(booking_lookup.table.columns)
        .agg(F.max(previous).alias("previous"))
        .filter(
            array(*_FINGERPRINT_COLUMNS)
            != array(*(previous[name] for name in _FINGERPRINT_COLUMNS))
        )
        .select(
            *_BOOKING_KEYS,
            "booked_at",
            previous["invoice_no"].alias("previous_invoice_no"),
            change_type.alias("line_change"),
            "amount",
            previous["amount"].alias("previous_amount"),
        )
    )


def _fingerprint_booking_lines(silver: DataFrame) -> DataFrame:
    """Deduplicate each booking's lines and add a 128-bit fingerprint as two 64-bit hashes."""
    hash_columns = {
        name: xxhash64(lit(seed), *_CONTENT_COLUMNS)
        for seed, name in enumerate(_FINGERPRINT_COLUMNS)
    }
    grouped_lines = filter_customer_sales(silver).groupBy(
        *_BOOKING_KEYS, *_CONTENT_COLUMNS
    )
    return grouped_lines.agg(F.min("invoice_date").alias("booked_at")).withColumns(
        hash_columns
    )


def _aggregate_bookings(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy(*_BOOKING_KEYS).agg(
        F.min("booked_at").alias("booked_at"),
        count("*").alias("lines"),
        revenue().alias("amount"),
        *(bit_xor(name).alias(name) for name in _FINGERPRINT_COLUMNS),
    )
