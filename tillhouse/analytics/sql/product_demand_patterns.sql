WITH weekly AS (
    SELECT stock_code, date_trunc('week', sale_day) AS week, sum(quantity) AS units
    FROM {{ operators.sales }} GROUP BY ALL
), spaced AS (
    SELECT *, date_diff('day', lag(week) OVER (PARTITION BY stock_code ORDER BY week), week) // 7
        AS gap
    FROM weekly
)
SELECT stock_code, count(*) AS sale_weeks, avg(units) AS mean_units, avg(gap) AS interval_weeks,
    var_pop(units) / avg(units) ** 2 AS variation,
    coalesce(['smooth', 'erratic', 'intermittent', 'lumpy'][1
        + CAST(100 * count(*) * sum(units * units) >= 149 * sum(units) * sum(units) AS INTEGER)
        + 2 * CAST(100 * sum(gap) >= 132 * count(gap) AS INTEGER)], 'one_off') AS pattern
FROM spaced GROUP BY stock_code
