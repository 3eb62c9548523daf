SELECT customer_id, ingest_date AS snapshot_date,
    CAST(max(invoice_date) AS DATE) AS last_order_date,
    CAST(ingest_date - CAST(max(invoice_date) AS DATE) AS INTEGER) AS recency_days,
    count(DISTINCT invoice_no) AS frequency_orders, sum(quantity * unit_price) AS monetary_value
FROM silver_lines GROUP BY customer_id, ingest_date
