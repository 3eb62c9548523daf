WITH spellings AS (
    SELECT country, count(*) AS lines, sum(line_value) AS total,
        nfc_normalize(upper(regexp_replace(trim(country, ' '), ' +', ' ', 'g'))) AS tidied
    FROM {{ operators.sales }} GROUP BY country
), countries AS (
    SELECT tidied, first(country ORDER BY lines DESC, country) AS country_name,
        round(sum(total), 2) AS country_revenue
    FROM spellings GROUP BY tidied
)
SELECT country, country_name, lines, round(total, 2) AS revenue, country_revenue
FROM spellings JOIN countries USING (tidied)
