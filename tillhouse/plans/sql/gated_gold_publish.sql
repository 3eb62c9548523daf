WITH verdicts AS (
    SELECT ingest_date AS ds, CAST(count(*) FILTER (NOT success) AS INTEGER) AS failed_checks
    FROM {{ plans.validate_silver }} GROUP BY ingest_date
), totals AS (
    SELECT ds, round(sum(revenue), 2) AS total FROM {{ plans.gold_country_performance }} GROUP BY ds
)
SELECT ds, failed_checks, failed_checks = 0 AS published,
    CASE WHEN failed_checks = 0 THEN 4 ELSE 0 END AS marts_stored,
    CASE WHEN failed_checks = 0 THEN coalesce(total, 0) END AS revenue
FROM verdicts LEFT JOIN totals USING (ds)
