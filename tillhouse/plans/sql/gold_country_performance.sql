SELECT ingest_date AS ds, country, round(sum(quantity * unit_price), 2) AS revenue,
    count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers
FROM silver_lines WHERE quantity * unit_price >= 0 GROUP BY ALL
