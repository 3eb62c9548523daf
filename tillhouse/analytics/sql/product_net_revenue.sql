SELECT stock_code, CAST(sum(greatest(quantity, 0)) AS BIGINT) AS units_sold,
    CAST(-sum(least(quantity, 0)) AS BIGINT) AS units_returned,
    round(sum(greatest(quantity, 0) * unit_price), 2) AS gross_revenue,
    round(-sum(least(quantity, 0) * unit_price), 2) AS refunds,
    round(gross_revenue - refunds, 2) AS net_revenue,
    units_returned / nullif(units_sold, 0) AS return_rate
FROM {{ operators.sales_and_returns }}
WHERE unit_price >= 0 AND isfinite(unit_price) GROUP BY stock_code
