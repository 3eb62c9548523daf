SELECT customer_id, DATE '2025-03-01' AS snapshot_date,
    CAST(max(invoice_date) AS DATE) AS last_order_date,
    CAST(snapshot_date - last_order_date AS INTEGER) AS recency_days,
    count(DISTINCT invoice_no) AS frequency_orders, sum(quantity * unit_price) AS monetary_value
FROM silver_lines GROUP BY customer_id
