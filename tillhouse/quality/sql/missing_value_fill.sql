WITH agreed AS (
    SELECT invoice_no,
        if(count(DISTINCT invoice_date) = 1, any_value(invoice_date), NULL) AS moment,
        if(count(DISTINCT customer_id) = 1, any_value(customer_id), NULL) AS buyer,
        if(count(DISTINCT country) = 1, any_value(country), NULL) AS place
    FROM bronze_typed GROUP BY invoice_no
)
SELECT line.* REPLACE (
        coalesce(invoice_date, moment) AS invoice_date,
        coalesce(customer_id, buyer) AS customer_id,
        coalesce(country, place) AS country),
    quantity * unit_price AS total_price,
    if(line.invoice_date IS NULL AND moment IS NOT NULL, ['invoice_date'], [])
        || if(line.customer_id IS NULL AND buyer IS NOT NULL, ['customer_id'], [])
        || if(line.country IS NULL AND place IS NOT NULL, ['country'], []) AS filled,
    coalesce(filled <> ['customer_id'] AND stock_code IS NOT NULL
        AND coalesce(line.invoice_date, moment) IS NOT NULL
        AND coalesce(line.country, place) IS NOT NULL
        AND quantity > 0 AND unit_price >= 0, false) AS rescued
FROM bronze_typed AS line JOIN agreed USING (invoice_no)
WHERE len(filled) > 0
