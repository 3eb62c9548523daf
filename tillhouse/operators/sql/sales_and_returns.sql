-- The distinct sale and return lines of typed bronze, across run dates.
SELECT DISTINCT invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price
FROM bronze_typed
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
    AND (quantity > 0 OR (quantity < 0 AND starts_with(invoice_no, 'C')))
