WITH judged AS (
    SELECT *, CASE
        WHEN invoice_no IS NULL OR stock_code IS NULL OR invoice_date IS NULL OR country IS NULL
            THEN 'missing_value'
        WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity_rule'
        WHEN unit_price IS NULL OR unit_price < 0 THEN 'price_rule'
    END AS rejected
    FROM bronze_typed
), fates AS (
    SELECT *, coalesce(rejected, CASE WHEN row_number() OVER (PARTITION BY ingest_date, rejected,
        invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price) = 1
        THEN 'kept' ELSE 'duplicate' END) AS fate,
        quantity * unit_price AS line_value
    FROM judged
)
SELECT ingest_date, fate, count(*) AS row_count,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    round(coalesce(sum(line_value) FILTER (isfinite(line_value)), 0), 2) AS amount
FROM fates GROUP BY ingest_date, fate
