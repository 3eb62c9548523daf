WITH lines AS (SELECT * FROM {{ operators.sales_and_returns }})
SELECT back.*, sale.invoice_no AS sale_invoice_no, sale.invoice_date AS sold_at,
    CAST(CAST(back.invoice_date AS DATE) - CAST(sale.invoice_date AS DATE) AS INTEGER) AS days_kept
FROM lines AS back
LEFT JOIN (SELECT * FROM lines WHERE quantity > 0) AS sale ON sale.customer_id = back.customer_id
    AND sale.stock_code = back.stock_code AND sale.invoice_date <= back.invoice_date
WHERE back.quantity < 0
QUALIFY row_number() OVER (PARTITION BY back ORDER BY sale.invoice_date DESC, sale.invoice_no) = 1
