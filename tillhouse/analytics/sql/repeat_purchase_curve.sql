WITH waits AS (
    SELECT list_sort(list(DISTINCT sale_day)) AS visits, len(visits) > 1 AS returned,
        CAST(date_trunc('quarter', min(sale_day)) AS DATE) AS cohort_quarter,
        CAST(coalesce(visits[2], (SELECT max(ingest_date) FROM silver_lines)) - min(sale_day)
            AS INTEGER) AS days
    FROM {{ operators.customer_sales }} GROUP BY customer_id
), steps AS (
    SELECT cohort_quarter, days,
        (SELECT count(*) FROM waits AS other
            WHERE other.cohort_quarter = own.cohort_quarter AND other.days >= own.days) AS waiting,
        count(*) AS came_back
    FROM waits AS own WHERE returned GROUP BY cohort_quarter, days
)
SELECT *, 1 - product(1 - came_back / waiting) OVER (PARTITION BY cohort_quarter ORDER BY days)
    AS repeat_share
FROM steps
