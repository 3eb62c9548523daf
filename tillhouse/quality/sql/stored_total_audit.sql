WITH judged AS (
    SELECT ingest_date, total_price, quantity * unit_price AS due, CASE
        WHEN total_price IS NOT DISTINCT FROM due OR abs(total_price - due) <= 0.005 THEN 'correct'
        WHEN total_price IS NULL THEN 'missing'
        WHEN due IS NULL THEN 'unverifiable'
        WHEN abs(total_price + due) <= 0.005 THEN 'wrong_sign'
        ELSE 'wrong_amount'
    END AS finding,
    CAST(if(isfinite(total_price), total_price, 0) AS DECIMAL(38, 8)) AS finite_stored,
    CAST(if(isfinite(due), due, 0) AS DECIMAL(38, 8)) AS finite_due
    FROM silver_lines
)
SELECT ingest_date, finding, count(*) AS lines,
    count(*) FILTER (finding != 'correct' AND coalesce(total_price >= 0, true)) AS unnoticed,
    CAST(round(sum(finite_stored), 2) AS DOUBLE) AS stored_amount,
    CAST(round(sum(finite_due), 2) AS DOUBLE) AS due_amount
FROM judged GROUP BY ingest_date, finding
