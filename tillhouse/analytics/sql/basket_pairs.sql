WITH members AS (
    SELECT invoice_no, stock_code, count(*) OVER (PARTITION BY stock_code) AS holders
    FROM {{ operators.sales }} GROUP BY invoice_no, stock_code
)
SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS baskets,
    count(*) / a.holders AS confidence_ab, count(*) / b.holders AS confidence_ba,
    count(*) * (SELECT count(DISTINCT invoice_no) FROM members) / (a.holders * b.holders) AS lift
FROM members AS a JOIN members AS b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.holders, b.holders HAVING count(*) >= 10
