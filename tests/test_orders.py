"""Tests comparing order and return matching, which avoids pairwise joins, with brute force."""

from collections import Counter, deque
from datetime import datetime, timedelta
from random import Random

import pytest

from tests.building import create_df, line
from tests.comparing import assert_same_rows
from tillhouse.analytics import invoices, returns

START = datetime(2025, 2, 1)

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_return_allocation_matches_fifo_queue(spark):
    rng, rows, expected = Random(0), [], Counter()
    queues_by_customer = {1: deque(), 2: deque()}
    for step in range(300):
        customer, quantity = rng.choice([1, 1, 1, 2]), rng.choice([-5, -2, -1, 1, 3, 4])
        invoice_no = f"{'C' if quantity < 0 else ''}{step}"
        timestamp = START + timedelta(hours=step)
        rows += [
            line(
                invoice_no=invoice_no,
                invoice_date=timestamp,
                customer_id=customer,
                quantity=quantity,
            )
        ]
        queue = queues_by_customer[customer]
        queue.extend([invoice_no] * quantity)
        expected.update(queue.popleft() for _ in range(min(-quantity, len(queue))))
    guest_return = line(invoice_no="C", customer_id=None, quantity=-1)
    bronze_df = create_df(
        spark, "bronze_typed", [*rows, *rows[:50], guest_return, line(customer_id=None)]
    )
    allocated_df = returns.allocate_returns(bronze_df).select(
        "invoice_no", "units_returned"
    )
    assert_same_rows(allocated_df.collect(), expected.items())


def test_amended_orders_match_pairwise_comparison(spark):
    rng = Random(0)
    orders = [set(rng.sample("ABCDEF", rng.randint(2, 5))) for _ in range(120)]
    change_types = {
        (1, 0): "added",
        (0, 1): "removed",
        (1, 1): "replaced",
        (0, 0): None,
    }
    expected = []
    for index, codes in enumerate(orders):
        candidates = [
            (str(prev_index), change_types[diff_counts])
            for prev_index, prev_codes in list(enumerate(orders))[
                max(index - 4, 0) : index
            ]
            if (diff_counts := (len(codes - prev_codes), len(prev_codes - codes)))
            in change_types
            and len(codes & prev_codes) >= 3
        ]
        if candidates and candidates[-1][1]:
            expected.append((str(index), *candidates[-1]))
    rows = [
        line(
            invoice_no=str(n),
            stock_code=code,
            invoice_date=START + timedelta(hours=6 * n),
        )
        for n, codes in enumerate(orders)
        for code in codes
    ]
    amended_df = invoices.amended(create_df(spark, "silver_lines", rows + rows[::3]))
    assert {change for *_, change in expected} == {"added", "removed", "replaced"}
    assert_same_rows(
        amended_df.select("invoice_no", "previous_invoice_no", "line_change").collect(),
        expected,
    )
