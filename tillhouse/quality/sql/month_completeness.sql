WITH first_deliveries AS (
    SELECT DISTINCT ON (invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price) *
    FROM {{ operators.sales }} ORDER BY ingest_date
)
SELECT sale_month, ingest_date, count(*) AS new_lines, round(sum(line_value), 2) AS new_revenue,
    CAST(ingest_date - last_day(sale_month) AS INTEGER) AS days_after_month,
    sum(count(*)) OVER (PARTITION BY sale_month ORDER BY ingest_date)
        / sum(count(*)) OVER (PARTITION BY sale_month) AS known_share
FROM first_deliveries GROUP BY sale_month, ingest_date
