WITH products AS (
    SELECT stock_code, round(sum(line_value), 2) AS revenue, CAST(revenue * 100 AS HUGEINT) AS cents
    FROM {{ operators.sales }} GROUP BY stock_code
), ranked AS (
    SELECT *, row_number() OVER best AS position, sum(cents) OVER best AS reached,
        sum(cents) OVER () AS total
    FROM products WINDOW best AS (ORDER BY revenue DESC, stock_code)
)
SELECT stock_code, position, revenue, reached / nullif(total, 0) AS cumulative_share,
    CASE WHEN (reached - cents) * 100 < total * 80 THEN 'A'
        WHEN (reached - cents) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
