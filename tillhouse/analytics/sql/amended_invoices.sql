WITH lines AS (
    SELECT customer_id, invoice_no, stock_code, quantity, unit_price, min(invoice_date) AS moment
    FROM {{ operators.customer_sales }} GROUP BY ALL
), sized AS (
    SELECT *, min(moment) OVER booking AS booked_at, count(*) OVER booking AS size,
        CAST(round(CAST(sum(quantity * unit_price) OVER booking AS DECIMAL(38, 8)), 2) AS DOUBLE)
            AS amount
    FROM lines WINDOW booking AS (PARTITION BY customer_id, invoice_no)
), neighbours AS (
    SELECT customer_id, later.invoice_no, later.booked_at,
        earlier.invoice_no AS previous_invoice_no, earlier.booked_at AS previous_booked_at,
        later.amount, earlier.amount AS previous_amount,
        min(later.size) - count(*) AS added, min(earlier.size) - count(*) AS removed
    FROM sized AS later JOIN sized AS earlier USING (customer_id, stock_code, quantity, unit_price)
    WHERE (earlier.booked_at, earlier.invoice_no) < (later.booked_at, later.invoice_no)
        AND later.booked_at <= earlier.booked_at + INTERVAL 1 DAY
    GROUP BY ALL HAVING count(*) >= 3 AND added <= 1 AND removed <= 1
)
SELECT customer_id, invoice_no, booked_at, previous_invoice_no,
    ['added', 'removed', 'replaced'][added + 2 * removed] AS line_change, amount, previous_amount
FROM neighbours
QUALIFY added + removed > 0 AND row_number() OVER (
    PARTITION BY customer_id, invoice_no
    ORDER BY previous_booked_at DESC, previous_invoice_no DESC) = 1
