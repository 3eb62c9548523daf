WITH numbers AS (
    SELECT TRY_CAST(regexp_extract(invoice_no, '\d+') AS BIGINT) AS number,
        min(ingest_date) AS next_delivered
    FROM bronze_typed WHERE number IS NOT NULL GROUP BY number
)
SELECT lag(number) OVER (ORDER BY number) + 1 AS first_missing, number - 1 AS last_missing,
    number - first_missing AS missing, next_delivered
FROM numbers QUALIFY missing > 0
