-- The units that a customer still holds are followed line by line; they never fall below zero.
WITH lines AS (
    SELECT *, CAST(quantity AS BIGINT) AS units, row_number() OVER (
        PARTITION BY customer_id, stock_code
        ORDER BY invoice_date, quantity DESC, invoice_no, unit_price NULLS FIRST) AS step
    FROM {{ operators.sales_and_returns }} WHERE customer_id IS NOT NULL
), accepted AS (
    SELECT customer_id, stock_code, sum(greatest(units, 0)) - list_reduce(
        list_prepend(0, list(units ORDER BY step)), lambda held, more: greatest(held + more, 0)
    ) AS taken
    FROM lines GROUP BY customer_id, stock_code
), sold AS (
    SELECT *, sum(units) OVER (PARTITION BY customer_id, stock_code ORDER BY step) AS sold_so_far
    FROM lines WHERE units > 0
)
SELECT invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price,
    CAST(least(units, taken - sold_so_far + units) AS BIGINT) AS units_returned,
    (units - units_returned) * unit_price AS net_value
FROM sold JOIN accepted USING (customer_id, stock_code)
WHERE units_returned > 0
