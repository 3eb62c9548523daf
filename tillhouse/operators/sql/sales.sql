-- Complete silver lines with units sold at a finite price.
SELECT *,
    quantity * unit_price AS line_value,
    CAST(invoice_date AS DATE) AS sale_day,
    CAST(date_trunc('month', invoice_date) AS DATE) AS sale_month
FROM silver_lines
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
    AND invoice_date IS NOT NULL AND country IS NOT NULL
    AND quantity > 0 AND unit_price >= 0 AND isfinite(unit_price)
