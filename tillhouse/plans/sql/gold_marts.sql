WITH stored (ds, mart, amount) AS (
    SELECT ds, 'daily_revenue', revenue FROM {{ plans.gold_daily_revenue }}
    UNION ALL SELECT ds, 'top_products', revenue FROM {{ plans.gold_top_products }}
    UNION ALL SELECT ds, 'country_performance', revenue FROM {{ plans.gold_country_performance }}
    UNION ALL
    SELECT snapshot_date, 'customer_rfm', monetary_value FROM {{ plans.gold_customer_rfm }}
), runs AS (
    SELECT ingest_date AS ds, count(*) AS silver_rows,
        unnest(['daily_revenue', 'top_products', 'country_performance', 'customer_rfm']) AS mart
    FROM silver_lines GROUP BY ingest_date
)
SELECT runs.ds, runs.mart, silver_rows, count(stored.ds) AS mart_rows,
    round(coalesce(sum(amount) FILTER (isfinite(amount)), 0), 2) AS amount
FROM runs LEFT JOIN stored ON stored.ds = runs.ds AND stored.mart = runs.mart
GROUP BY ALL
