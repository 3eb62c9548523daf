WITH months AS (
    SELECT customer_id, sale_month, sum(line_value) AS amount,
        sale_month = min(sale_month) OVER (PARTITION BY customer_id) AS is_first
    FROM {{ operators.customer_sales }} GROUP BY customer_id, sale_month
), carried AS (
    SELECT customer_id, CAST(sale_month + INTERVAL 1 MONTH AS DATE) AS sale_month,
        true AS was_active
    FROM months
)
SELECT sale_month,
    CASE WHEN amount IS NULL THEN 'lapsed' WHEN is_first THEN 'new'
        WHEN was_active THEN 'retained' ELSE 'reactivated' END AS status,
    count(*) AS customers, round(coalesce(sum(amount), 0), 2) AS revenue
FROM months FULL JOIN carried USING (customer_id, sale_month)
WHERE sale_month <= (SELECT max(sale_month) FROM months) GROUP BY ALL
