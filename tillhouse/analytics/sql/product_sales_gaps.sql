WITH sold AS {{ operators.sales }},
shop AS (SELECT sale_day, count(*) AS lines FROM sold GROUP BY sale_day),
products AS (
    SELECT stock_code, count(*) AS own_lines, sum(line_value) AS own_value,
        min(sale_day) AS first_day, max(sale_day) AS last_day
    FROM sold GROUP BY stock_code
), spells AS (
    SELECT stock_code, sale_day AS last_sold,
        lead(sale_day) OVER (PARTITION BY stock_code ORDER BY sale_day) AS next_sold
    FROM sold GROUP BY stock_code, sale_day
), measured AS (
    SELECT *,
        (SELECT sum(lines) FROM shop WHERE sale_day > last_sold AND sale_day < next_sold) AS silent,
        (SELECT sum(lines) FROM shop WHERE sale_day BETWEEN first_day AND last_day) AS listed
    FROM spells JOIN products USING (stock_code)
)
SELECT stock_code, last_sold, next_sold, own_lines * silent / listed AS expected_lines,
    own_value * silent / listed AS expected_revenue
FROM measured WHERE own_lines * silent >= 10 * listed
