WITH observed AS (
    SELECT *, quantile_disc(unit_price, 0.5) OVER (PARTITION BY stock_code) AS usual
    FROM {{ operators.sales }} WHERE unit_price > 0
    QUALIFY unit_price BETWEEN usual / 2 AND usual * 2
), fitted AS (
    SELECT stock_code, count(*) AS observations, regr_slope(ln(quantity), ln(unit_price)) AS slope,
        regr_intercept(ln(quantity), ln(unit_price)) AS height
    FROM observed GROUP BY stock_code HAVING count(*) >= 30 AND count(DISTINCT unit_price) >= 3
)
SELECT stock_code, observations, CASE WHEN abs(slope) < 1e-6 THEN 0 ELSE slope END AS elasticity,
    CASE WHEN abs(height) < 1e-6 THEN 0 ELSE height END AS intercept
FROM fitted
