SELECT period_start,
    CAST(row_number() OVER (PARTITION BY period_start ORDER BY sum(quantity) DESC, stock_code)
        AS INTEGER) AS position,
    stock_code, CAST(sum(quantity) AS BIGINT) AS units
FROM (
    SELECT sale_day - CAST(unnest(range(7)) AS INTEGER) AS period_start, stock_code, quantity
    FROM {{ operators.sales }}
)
GROUP BY period_start, stock_code QUALIFY position <= 5
