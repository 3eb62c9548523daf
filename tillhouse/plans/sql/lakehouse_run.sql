WITH text_lines AS (
    SELECT *, CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS iso_time
    FROM {{ plans.bronze_ingest }}
), timed AS (
    SELECT *, CASE WHEN count(iso_time) OVER run = count(date_text) OVER run
        THEN iso_time ELSE invoice_date END AS sold_at
    FROM {{ operators.typed_text }} WINDOW run AS (PARTITION BY ingest_date)
), silver_lines AS (
    SELECT DISTINCT ingest_date, invoice_no, stock_code, sold_at AS invoice_date, customer_id,
        quantity, unit_price
    FROM timed
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND sold_at IS NOT NULL
        AND country IS NOT NULL AND in_range
)
SELECT * FROM {{ plans.gold_daily_revenue }}
