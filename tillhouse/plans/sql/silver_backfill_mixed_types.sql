WITH lines AS (
    SELECT ingest_date, invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price
    FROM {{ plans.silver_transform }}
    UNION
    SELECT ingest_date, invoice_no, stock_code, invoice_date, CAST(customer_id AS VARCHAR),
        quantity, unit_price
    FROM {{ operators.kept_typed_bronze }}
)
SELECT ingest_date, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    CAST(sum(quantity) AS BIGINT) AS units,
    min(invoice_date) AS first_sale, max(invoice_date) AS last_sale
FROM lines GROUP BY ingest_date
