SELECT invoice_no, stock_code, invoice_date, quantity, unit_price,
    quantile_disc(unit_price, 0.5) OVER product AS usual_price,
    CASE WHEN unit_price > 8 * usual_price THEN 'high'
        WHEN unit_price < usual_price / 8 THEN 'low' END AS direction
FROM {{ operators.sales }} WHERE unit_price > 0
WINDOW product AS (PARTITION BY stock_code)
QUALIFY count(*) OVER product >= 20 AND direction IS NOT NULL
