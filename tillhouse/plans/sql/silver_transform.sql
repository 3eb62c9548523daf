SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
    country, ingest_date, total_price
FROM {{ operators.typed_bronze_lines }}
WHERE complete AND in_range
QUALIFY row_number() OVER (
    PARTITION BY
        ingest_date, invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price
    ORDER BY description NULLS LAST, country) = 1
