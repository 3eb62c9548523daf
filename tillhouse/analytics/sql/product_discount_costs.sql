WITH paid AS (
    SELECT * FROM {{ operators.sales }} WHERE unit_price > 0
), listed AS (
    SELECT stock_code, sale_month, unit_price AS list_price
    FROM paid GROUP BY stock_code, sale_month, unit_price
    QUALIFY row_number() OVER (
        PARTITION BY stock_code, sale_month ORDER BY count(*) DESC, unit_price DESC) = 1
), lines AS (
    SELECT *, if(unit_price < list_price AND 2 * unit_price >= list_price, quantity, 0) AS reduced
    FROM paid JOIN listed USING (stock_code, sale_month)
)
SELECT stock_code, sale_month, list_price, CAST(sum(quantity) AS BIGINT) AS units,
    CAST(sum(reduced) AS BIGINT) AS discounted_units,
    CAST(round(CAST(sum(reduced * (list_price - unit_price)) AS DECIMAL(38, 8)), 2) AS DOUBLE)
        AS given_away
FROM lines GROUP BY ALL
