SELECT ingest_date AS ds, stock_code, description,
    round(sum(quantity * unit_price), 2) AS revenue,
    CAST(sum(quantity) AS BIGINT) AS qty, count(DISTINCT customer_id) AS customers
FROM silver_lines WHERE quantity * unit_price >= 0 GROUP BY ALL
