WITH lines AS (
    SELECT *, min(sale_month) OVER (PARTITION BY customer_id) AS cohort_month,
        date_diff('month', cohort_month, sale_month) AS age, max(sale_month) OVER () AS last_month
    FROM {{ operators.customer_sales }}
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, last_month))) AS age
    FROM lines GROUP BY cohort_month, last_month
), cells AS (
    SELECT cohort_month, CAST(age AS INTEGER) AS months_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers,
        active_customers / cohort_size AS retention,
        round(coalesce(sum(line_value), 0), 2) AS revenue
    FROM grid LEFT JOIN lines USING (cohort_month, age) GROUP BY cohort_month, age, cohort_size
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
    AS value_per_customer
FROM cells
