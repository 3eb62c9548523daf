-- Each country's revenue on every day from its first sale to its last.
WITH sold AS (
    SELECT country, sale_day AS date, round(sum(line_value), 2) AS revenue
    FROM {{ operators.sales }} GROUP BY ALL
), calendar AS (
    SELECT country,
        CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM sold GROUP BY country
)
SELECT country, date, coalesce(revenue, 0) AS revenue
FROM calendar LEFT JOIN sold USING (country, date)
