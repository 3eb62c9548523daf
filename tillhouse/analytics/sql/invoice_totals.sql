SELECT invoice_no, min(invoice_date) AS ordered_at, min(customer_id) AS customer_id,
    first(country ORDER BY country_lines DESC, country) AS country, count(*) AS lines,
    count(DISTINCT stock_code) AS products, CAST(sum(quantity) AS BIGINT) AS units,
    round(sum(line_value), 2) AS revenue, count(DISTINCT (customer_id, country)) = 1 AS consistent
FROM (
    SELECT *, count(*) OVER (PARTITION BY invoice_no, country) AS country_lines
    FROM {{ operators.sales }}
)
GROUP BY invoice_no
