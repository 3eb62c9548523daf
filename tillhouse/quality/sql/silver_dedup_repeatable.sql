SELECT *, count(*) OVER line AS copies, count(DISTINCT (description, country)) OVER line AS variants
FROM {{ operators.kept_typed_bronze }}
WINDOW line AS (
    PARTITION BY
        ingest_date, invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price)
QUALIFY row_number() OVER (line ORDER BY description NULLS LAST, country) = 1
