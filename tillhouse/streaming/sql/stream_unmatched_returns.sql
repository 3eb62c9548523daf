WITH lines AS (SELECT * FROM {{ operators.sales_and_returns }} WHERE customer_id IS NOT NULL)
SELECT * FROM lines AS back
WHERE quantity < 0 AND NOT EXISTS (
    SELECT 1 FROM lines AS sale
    WHERE sale.quantity > 0 AND sale.customer_id = back.customer_id
        AND sale.stock_code = back.stock_code
        AND sale.invoice_date BETWEEN back.invoice_date - INTERVAL 720 HOURS AND back.invoice_date
)
