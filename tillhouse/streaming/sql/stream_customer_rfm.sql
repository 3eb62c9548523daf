SELECT customer_id, max(max(ingest_date)) OVER () AS snapshot_date,
    max(sale_day) AS last_order_date,
    CAST(snapshot_date - last_order_date AS INTEGER) AS recency_days,
    count(DISTINCT invoice_no) AS frequency_orders, sum(line_value) AS monetary_value
FROM {{ operators.sales }} GROUP BY customer_id
