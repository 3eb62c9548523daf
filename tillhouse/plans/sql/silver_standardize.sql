SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
    country, ingest_date, total_price
FROM {{ operators.typed_bronze_lines }}
