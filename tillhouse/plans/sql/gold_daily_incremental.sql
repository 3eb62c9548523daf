WITH lines AS (
    SELECT invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price,
        max(ingest_date) AS last_ds
    FROM silver_lines
    WHERE invoice_date IS NOT NULL AND quantity * unit_price >= 0
        AND isfinite(quantity * unit_price)
    GROUP BY ALL
)
SELECT CAST(invoice_date AS DATE) AS date, round(sum(quantity * unit_price), 2) AS revenue,
    count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
    max(last_ds) AS last_ds
FROM lines GROUP BY ALL
