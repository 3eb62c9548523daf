WITH versions AS (
    SELECT DISTINCT ON (
        invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price, ingest_date) *
    FROM silver_lines ORDER BY description NULLS LAST, country NULLS LAST
)
SELECT invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price,
    ingest_date, description, country,
    lag(ingest_date) OVER runs AS previous_ingest_date,
    lag(description) OVER runs AS previous_description,
    lag(country) OVER runs AS previous_country
FROM versions
WINDOW runs AS (
    PARTITION BY invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price
    ORDER BY ingest_date)
QUALIFY previous_ingest_date IS NOT NULL AND (
    description IS DISTINCT FROM previous_description OR country IS DISTINCT FROM previous_country)
