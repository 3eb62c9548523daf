WITH report AS (
    SELECT ['month_country', 'month', 'country', 'all'][1 + grouping(sale_month, country)] AS level,
        sale_month, country, round(sum(line_value), 2) AS revenue,
        count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers
    FROM {{ operators.sales }} GROUP BY CUBE (sale_month, country) HAVING count(*) > 0
)
SELECT report.*, report.revenue / nullif(earlier.revenue, 0) AS growth_factor
FROM report LEFT JOIN report AS earlier ON earlier.level = report.level
    AND earlier.country IS NOT DISTINCT FROM report.country
    AND earlier.sale_month + INTERVAL 1 MONTH = report.sale_month
