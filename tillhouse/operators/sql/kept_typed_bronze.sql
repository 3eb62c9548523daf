-- Typed bronze rows that pass the standard rules, repeats included.
SELECT * FROM bronze_typed
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
    AND invoice_date IS NOT NULL AND country IS NOT NULL
    AND quantity > 0 AND unit_price >= 0
