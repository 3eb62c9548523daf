-- Of a line's rows the first batch's is kept. This states the choice within a single batch.
SELECT * FROM {{ plans.silver_transform }}
QUALIFY row_number() OVER (
    PARTITION BY invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price
    ORDER BY description NULLS LAST, country, ingest_date) = 1
