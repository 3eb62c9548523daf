WITH visits AS (
    SELECT customer_id, sale_day,
        sale_day - lag(sale_day) OVER (PARTITION BY customer_id ORDER BY sale_day) AS gap
    FROM {{ operators.customer_sales }} GROUP BY customer_id, sale_day
)
SELECT customer_id, count(*) AS purchase_days, median(gap) AS median_gap,
    CAST(max(gap) AS INTEGER) AS longest_gap,
    CAST((SELECT max(ingest_date) FROM silver_lines) - max(sale_day) AS INTEGER) AS recency_days,
    (SELECT max(ingest_date) FROM silver_lines) - max(sale_day) > 2 * median(gap) AS overdue
FROM visits GROUP BY customer_id HAVING count(*) > 1
