SELECT *,
    round(sum(revenue) OVER (days RANGE INTERVAL 6 DAYS PRECEDING), 2) AS revenue_7d,
    round(sum(revenue) OVER (days RANGE INTERVAL 27 DAYS PRECEDING), 2) AS revenue_28d,
    round(sum(revenue) OVER (PARTITION BY country, date_trunc('month', date) ORDER BY date), 2)
        AS month_to_date
FROM {{ analytics.gap_free_days }}
WINDOW days AS (PARTITION BY country ORDER BY date)
