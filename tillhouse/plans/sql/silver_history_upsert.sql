SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
    country, min(ingest_date) OVER line AS first_ingest_date, ingest_date AS last_ingest_date,
    count(DISTINCT ingest_date) OVER line AS deliveries
FROM silver_lines
WINDOW line AS (
    PARTITION BY invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price)
QUALIFY row_number() OVER (
    line ORDER BY ingest_date DESC, description NULLS LAST, country NULLS LAST) = 1
