WITH sold AS (
    SELECT stock_code, sale_month, sum(quantity) AS units, sum(line_value) AS total,
        total / units AS price
    FROM {{ operators.sales }} GROUP BY stock_code, sale_month
), earlier AS (
    SELECT * REPLACE (CAST(sale_month + INTERVAL 1 MONTH AS DATE) AS sale_month) FROM sold
)
SELECT sale_month, round(sum(earlier.total), 2) AS previous_revenue,
    round(coalesce(sum((sold.units - earlier.units) * earlier.price), 0), 2) AS volume_effect,
    round(coalesce(sum((sold.price - earlier.price) * sold.units), 0), 2) AS price_effect,
    round(coalesce(sum(sold.total) FILTER (earlier.units IS NULL), 0), 2) AS added_products,
    round(coalesce(-sum(earlier.total) FILTER (sold.units IS NULL), 0), 2) AS dropped_products,
    round(sum(sold.total), 2) AS revenue
FROM sold FULL JOIN earlier USING (stock_code, sale_month)
GROUP BY sale_month HAVING count(sold.units) > 0 AND count(earlier.units) > 0
