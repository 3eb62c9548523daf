WITH visits AS (
    SELECT DISTINCT customer_id, sale_day FROM {{ operators.customer_sales }}
), calendar AS (
    SELECT
        CAST(unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY)) AS DATE) AS date
    FROM visits
)
SELECT date, count(DISTINCT customer_id) FILTER (date - sale_day < 1) AS active_1d,
    count(DISTINCT customer_id) FILTER (date - sale_day < 7) AS active_7d,
    count(DISTINCT customer_id) FILTER (date - sale_day < 30) AS active_30d,
    count(DISTINCT customer_id) AS active_90d
FROM calendar LEFT JOIN visits ON sale_day BETWEEN date - 89 AND date GROUP BY date
