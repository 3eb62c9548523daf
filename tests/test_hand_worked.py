"""Report tests with hand-computed results, covering ties, nulls, zeros and boundary values."""

from datetime import date, datetime

import pytest

from tests.building import DAY_1, DAY_2, DAY_3, create_df, line, write_table
from tests.comparing import assert_same_rows
from tillhouse.analytics import (
    countries,
    customers,
    invoices,
    prices,
    products,
    returns,
    revenue,
)
from tillhouse.quality import completeness, deliveries, queries

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def sale(
    month: int, day: int, quantity: int = 1, unit_price: float = 1.0, **overrides
) -> dict:
    sold_at = datetime(2025, month, day, 9)
    return (
        line(invoice_date=sold_at, quantity=quantity, unit_price=unit_price) | overrides
    )


@pytest.fixture
def check(spark):
    def assert_report_rows(
        report, rows: list[dict], expected: list[tuple], table="silver_lines"
    ) -> None:
        assert_same_rows(report(create_df(spark, table, rows)).collect(), expected)

    return assert_report_rows


def test_credit_notes_fill_invoice_numbering_gaps(check):
    rows = [
        line(invoice_no=invoice_no)
        for invoice_no in ("10", "C11", "012", "15", "void", None)
    ]
    rows += [
        line(invoice_no=invoice_no, ingest_date=DAY_2) for invoice_no in ("15", "17")
    ]
    check(completeness.numbering_gaps, rows, [(13, 14, 2, DAY_1), (16, 16, 1, DAY_2)])


def test_amendment_requires_one_line_change_within_one_day(spark):
    orders = {"1": (1, "ABC"), "2": (2, "ABCD"), "3": (3, "ABCE"), "4": (5, "ABC")}
    rows = [
        sale(2, day, invoice_no=invoice_no, stock_code=code)
        for invoice_no, (day, codes) in orders.items()
        for code in codes
    ]
    amended_df = invoices.amended(create_df(spark, "silver_lines", rows))
    actual = amended_df.select(
        "invoice_no", "previous_invoice_no", "line_change", "amount"
    ).collect()
    assert_same_rows(actual, [("2", "1", "added", 4.0), ("3", "2", "replaced", 4.0)])


def test_returns_are_allocated_fifo_to_prior_purchases(spark):
    rows = [sale(2, 2, 2), sale(2, 3, 5, 2.0), sale(2, 9, 4)]
    rows += [sale(2, 1, -9, invoice_no="C1"), sale(2, 4, -3, invoice_no="C2")]
    allocated_df = returns.allocate_returns(create_df(spark, "bronze_typed", rows))
    actual = allocated_df.select("quantity", "units_returned", "net_value").collect()
    assert_same_rows(actual, [(2, 2, 0.0), (5, 1, 8.0)])


def test_month_build_up_counts_each_line_on_its_first_ingest_date(check):
    rows = [sale(2, day) for day in (1, 2, 3)]
    rows += [sale(2, 3, ingest_date=DAY_2), sale(2, 28, 5, ingest_date=DAY_2)]
    expected = [(FEBRUARY, DAY_1, 3, 3.0, 1, 0.75), (FEBRUARY, DAY_2, 1, 5.0, 32, 1.0)]
    check(completeness.month_build_up, rows, expected)


def test_merges_country_spellings_and_breaks_ties_lexicographically(check):
    spellings = ["Île", "Île", " île", "Ile", "ILE"]
    expected = [("Île", "Île", 2, 2.0, 3.0), (" île", "Île", 1, 1.0, 3.0)]
    expected += [("Ile", "ILE", 1, 1.0, 2.0), ("ILE", "ILE", 1, 1.0, 2.0)]
    check(
        countries.country_dimension,
        [sale(2, 1, country=name) for name in spellings],
        expected,
    )


def test_country_history_ignores_spelling_variants_but_tracks_moving_back(check):
    daily_countries = enumerate(["Orla", "ORLA", "Veld", "Orla"], start=1)
    check(
        lambda df: countries.customer_countries(df).select("country", "valid_from"),
        [sale(2, day, country=country) for day, country in daily_countries]
        + [line(customer_id=None)],
        [("Orla", FEBRUARY), ("Veld", date(2025, 2, 3)), ("Orla", date(2025, 2, 4))],
    )


def test_revenue_bridge_reconciles_and_skips_months_without_prior_month(check):
    rows = [sale(1, 5, 10, 2.0), sale(2, 5, 12, 2.5), sale(4, 5)]
    rows += [sale(1, 5, 7, stock_code="OLD"), sale(2, 5, 3, stock_code="NEW")]
    check(revenue.monthly_bridge, rows, [(FEBRUARY, 27.0, 4.0, 6.0, 3.0, -7.0, 33.0)])


def test_orders_are_bucketed_by_first_hour_and_peak_ties_use_earliest_date(check):
    rows = [sale(2, 3), sale(2, 4, 2), sale(2, 10, 4, invoice_no="901")]
    check(revenue.weekly_rhythm, rows, [(1, 9, 2, 2, 7.0, 1, date(2025, 2, 3))])


def test_totals_count_distinct_orders_and_growth_from_zero_is_null(check):
    rows = [
        sale(1, 31, 1, 0.0),
        sale(2, 1, 2),
        sale(3, 1, 3, invoice_no="901", customer_id=None),
    ]
    expected = [
        ("all", None, None, 5.0, 2, 1, None),
        ("month", JANUARY, None, 0.0, 1, 1, None),
    ]
    expected += [
        ("month", FEBRUARY, None, 2.0, 1, 1, None),
        ("month", MARCH, None, 3.0, 1, 0, 1.5),
    ]
    check(
        lambda df: revenue.monthly_report(df).filter("country IS NULL"), rows, expected
    )


def test_sales_gap_requires_at_least_ten_expected_lines(check):
    product_sales = [sale(2, 1), sale(2, 9)] * 10
    other_sale = sale(2, 5, stock_code="K2")
    check(
        products.sales_gaps,
        product_sales + [other_sale] * 20,
        [("K1", FEBRUARY, date(2025, 2, 9), 10.0, 10.0)],
    )
    check(products.sales_gaps, product_sales + [other_sale] * 19, [])


def test_classifies_each_demand_pattern(check):
    second_sale = {"A": (10, 1), "B": (10, 9), "C": (24, 1), "D": (24, 9), "E": (9, 1)}
    rows = [sale(2, 3, stock_code=code) for code in second_sale]
    rows += [
        sale(2, *sale_args, stock_code=code) for code, sale_args in second_sale.items()
    ]
    expected = [
        ("A", 2, 1.0, 1.0, 0.0, "smooth"),
        ("B", 2, 5.0, 1.0, 0.64, "erratic"),
        ("C", 2, 1.0, 3.0, 0.0, "intermittent"),
        ("D", 2, 5.0, 3.0, 0.64, "lumpy"),
        ("E", 1, 2.0, None, 0.0, "one_off"),
    ]
    check(products.demand_patterns, rows, expected)


def test_discounts_exclude_prices_below_half_of_list_price(check):
    rows = [sale(2, 1, 1, 10.0), sale(2, 2, 2, 5.0), sale(2, 3, 4, 4.99)]
    check(prices.discount_costs, rows, [("K1", FEBRUARY, 10.0, 7, 2, 10.0)])


def test_corrections_include_only_changed_descriptions(check):
    descriptions = {DAY_1: "FELT HAT", DAY_2: "FELT HAT", DAY_3: None}
    columns = (
        "previous_ingest_date",
        "ingest_date",
        "previous_description",
        "description",
    )
    check(
        lambda df: deliveries.corrections(df).select(*columns),
        [
            line(customer_id=None, ingest_date=day, description=text)
            for day, text in descriptions.items()
        ],
        [(DAY_2, DAY_3, "FELT HAT", None)],
    )


def test_stored_totals_reports_each_finding_type(check):
    rows = [line(total_price=total) for total in (7.504, None, -7.5, 7.51)]
    expected = [
        (DAY_1, "correct", 1, 0, 7.5, 7.5),
        (DAY_1, "missing", 1, 1, 0.0, 7.5),
        (DAY_1, "wrong_sign", 1, 0, -7.5, 7.5),
        (DAY_1, "wrong_amount", 1, 1, 7.51, 7.5),
        (DAY_1, "unverifiable", 1, 1, 2.0, 0.0),
    ]
    check(
        deliveries.stored_totals,
        [*rows, line(quantity=None, total_price=2.0)],
        expected,
    )


def test_write_offs_are_deduplicated_and_exclude_returns(check):
    rows = [sale(2, 1, 1, price) for price in (2.0, 3.0, 90.0)] + [
        sale(2, 2, -1, invoice_no="C1")
    ]
    rows += [sale(2, 3, -4, 0.0, description="damp")] * 2
    rows += [sale(2, 3, -1, 0.0, description=None, stock_code="UNSOLD")]
    expected = [
        ("K1", FEBRUARY, "damp", 1, 4, 12.0),
        ("UNSOLD", FEBRUARY, None, 1, 1, None),
    ]
    columns = ("stock_code", "month", "remark", "lines", "units", "lost_revenue")
    check(
        lambda df: returns.write_offs(df).select(*columns),
        rows,
        expected,
        "bronze_typed",
    )


def test_customer_ingested_exactly_ninety_days_ago_is_not_new(check):
    purchases = [(7, 1, date(2025, 1, 31)), (7, 2, DAY_3), (8, 4, FEBRUARY)]
    select_exprs = ("from_segment = 'new'", "customers", "revenue_since", "share")
    check(
        lambda df: customers.segment_migration(df).selectExpr(*select_exprs),
        [
            sale(1, 1, quantity, customer_id=customer, ingest_date=day)
            for customer, quantity, day in purchases
        ],
        [(False, 1, 2.0, 1.0), (True, 1, 4.0, 1.0)],
    )


def test_repeat_purchase_curve_censors_customers_with_short_history(check):
    purchase_days = {1: (1, 3), 2: (1, 11, 12), 3: (1, 1), 4: (24,)}
    rows = [
        sale(2, day, customer_id=customer)
        for customer, days in purchase_days.items()
        for day in days
    ]
    expected = [(JANUARY, 2, 4, 1, 0.25), (JANUARY, 10, 2, 1, 0.625)]
    check(customers.repeat_purchase_curve, rows, expected)


def test_concentration_handles_exact_eighty_percent_share_and_zero_revenue(check):
    rows = [sale(2, 1, 8), sale(2, 1, 2, customer_id=8), sale(3, 1, 1, 0.0)]
    expected = [
        (FEBRUARY, 2, 10.0, 0.8, 0.8, 1, 0.3),
        (MARCH, 1, 0.0, None, None, 0, None),
    ]
    check(customers.revenue_concentration, rows, expected)


def test_strict_suite_flags_duplicates_and_allows_25_percent_null_customers(
    spark, tmp_path
):
    write_table(
        tmp_path, "silver_lines", [line(), line(), line(), line(customer_id=None)]
    )
    failed_df = queries.validate_silver_strict(spark, str(tmp_path)).filter(
        "NOT success"
    )
    assert failed_df.select("check_no", "violations").collect() == [(9, 2)]
