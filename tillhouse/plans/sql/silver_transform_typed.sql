SELECT *, quantity * unit_price AS total_price
FROM {{ operators.kept_typed_bronze }}
QUALIFY row_number() OVER (
    PARTITION BY
        ingest_date, invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price
    ORDER BY description NULLS LAST, country) = 1
