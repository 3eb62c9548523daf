-- Each known customer's recency, frequency and monetary value on the newest run date.
SELECT customer_id,
    CAST((SELECT max(ingest_date) FROM silver_lines) - max(sale_day) AS INTEGER) AS recency_days,
    count(DISTINCT invoice_no) AS frequency_orders, round(sum(line_value), 2) AS monetary_value
FROM {{ operators.customer_sales }} GROUP BY customer_id
