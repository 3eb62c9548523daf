WITH cells AS (
    SELECT * FROM {{ plans.bronze_ingest }}
    UNPIVOT INCLUDE NULLS (cell FOR col_name IN (invoice_no, stock_code, description, quantity,
        invoice_date, unit_price, customer_id, country))
), typed AS (
    SELECT ingest_date, col_name,
        CASE
            WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+'))
                AND count(TRY_CAST(cell AS INTEGER)) = count(cell) THEN 'int'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+'))
                AND count(TRY_CAST(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'double'
            WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'))
                AND count(try_strptime(cell, '%Y-%m-%d %H:%M:%S')) = count(cell) THEN 'timestamp'
            ELSE 'string'
        END AS stored_type,
        count(*) AS row_count, count(cell) AS non_null
    FROM cells GROUP BY ingest_date, col_name
)
SELECT *, coalesce(
    stored_type <> lag(stored_type) OVER (PARTITION BY col_name ORDER BY ingest_date), false
) AS drifted
FROM typed
