WITH rejected AS (
    SELECT *, CASE
        WHEN invoice_no IS NULL THEN ['invoice_no', 'missing']
        WHEN stock_code IS NULL THEN ['stock_code', 'missing']
        WHEN date_text IS NULL THEN ['invoice_date', 'missing']
        WHEN invoice_date IS NULL THEN ['invoice_date', 'unreadable']
        WHEN country IS NULL THEN ['country', 'missing']
        WHEN quantity_text IS NULL THEN ['quantity', 'missing']
        WHEN quantity IS NULL THEN ['quantity', 'unreadable']
        WHEN quantity <= 0 THEN ['quantity', 'out_of_range']
        WHEN price_text IS NULL THEN ['unit_price', 'missing']
        WHEN unit_price IS NULL THEN ['unit_price', 'unreadable']
        ELSE ['unit_price', 'out_of_range']
    END AS failure
    FROM {{ operators.typed_bronze_lines }}
    WHERE NOT (complete AND in_range)
)
SELECT invoice_no, stock_code, description, quantity_text AS quantity, date_text AS invoice_date,
    price_text AS unit_price, customer_id, country, ingest_date,
    failure[1] AS failed_column, failure[2] AS reason
FROM rejected
