SELECT customer_id, snapshot_date, max(sale_day) AS last_order_date,
    CAST(snapshot_date - max(sale_day) AS INTEGER) AS recency_days,
    count(DISTINCT invoice_no) AS frequency_orders, sum(line_value) AS monetary_value
FROM {{ operators.customer_sales }}
JOIN (SELECT DISTINCT ingest_date AS snapshot_date FROM silver_lines)
    ON ingest_date <= snapshot_date
GROUP BY customer_id, snapshot_date
