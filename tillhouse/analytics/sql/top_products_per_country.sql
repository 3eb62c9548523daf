WITH ranked AS (
    SELECT country, sale_month,
        CAST(row_number() OVER (market ORDER BY revenue DESC, stock_code) AS INTEGER) AS position,
        stock_code, revenue, revenue / nullif(sum(revenue) OVER market, 0) AS share
    FROM (
        SELECT country, sale_month, stock_code, round(sum(line_value), 2) AS revenue
        FROM {{ operators.sales }} GROUP BY ALL
    )
    WINDOW market AS (PARTITION BY country, sale_month)
)
SELECT ranked.*, earlier.position AS previous_position
FROM ranked LEFT JOIN ranked AS earlier ON earlier.country = ranked.country
    AND earlier.stock_code = ranked.stock_code
    AND earlier.sale_month + INTERVAL 1 MONTH = ranked.sale_month
WHERE ranked.position <= 10
