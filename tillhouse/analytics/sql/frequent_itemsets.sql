-- Each frequent set is kept with the invoices that hold it, and grows by one later code a step.
WITH RECURSIVE members AS (
    SELECT DISTINCT invoice_no, stock_code FROM {{ operators.sales }}
), totals AS (
    SELECT count(DISTINCT invoice_no) AS total FROM members
), sets (codes, holders) AS (
    SELECT CAST([] AS VARCHAR[]), list(DISTINCT invoice_no) FROM members
    UNION ALL
    SELECT list_append(codes, stock_code), list(invoice_no)
    FROM (SELECT codes, unnest(holders) AS invoice_no FROM sets) JOIN members USING (invoice_no)
    WHERE codes = [] OR stock_code > codes[-1]
    GROUP BY codes, stock_code
    HAVING count(*) >= 15 AND count(*) * 500 >= (SELECT total FROM totals)
)
SELECT codes, CAST(len(codes) AS INTEGER) AS set_size, len(holders) AS baskets,
    len(holders) / (SELECT total FROM totals) AS support
FROM sets WHERE len(codes) > 1
