WITH written_off AS (
    SELECT stock_code, CAST(date_trunc('month', invoice_date) AS DATE) AS month, quantity,
        min(description) AS remark
    FROM bronze_typed
    WHERE quantity < 0 AND NOT starts_with(invoice_no, 'C')
        AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price
), usual AS (
    SELECT stock_code, quantile_disc(unit_price, 0.5) AS usual_price
    FROM {{ operators.kept_typed_bronze }}
    WHERE unit_price > 0 AND isfinite(unit_price) GROUP BY stock_code
)
SELECT stock_code, month, remark, count(*) AS lines, CAST(-sum(quantity) AS BIGINT) AS units,
    usual_price,
    CAST(round(CAST(units * usual_price AS DECIMAL(38, 8)), 2) AS DOUBLE) AS lost_revenue
FROM written_off LEFT JOIN usual USING (stock_code)
GROUP BY stock_code, month, remark, usual_price
