WITH tidied AS (
    SELECT *, upper(regexp_replace(trim(stock_code, ' '), ' +', ' ', 'g')) AS product_code,
        nullif(upper(regexp_replace(trim(description, ' '), ' +', ' ', 'g')), '') AS name
    FROM {{ operators.sales }}
)
SELECT product_code, first(name ORDER BY uses DESC, name) AS product_name,
    count(DISTINCT description) AS spellings, min(sale_day) AS first_sold,
    max(sale_day) AS last_sold, round(sum(line_value), 2) AS revenue
FROM (SELECT *, count(name) OVER (PARTITION BY product_code, name) AS uses FROM tidied)
GROUP BY product_code
