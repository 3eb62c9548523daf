WITH day_countries AS (
    SELECT customer_id, sale_day, country_name
    FROM {{ operators.customer_sales }} JOIN {{ analytics.country_dimension }} USING (country)
    GROUP BY customer_id, sale_day, country_name
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, sale_day ORDER BY count(*) DESC, country_name) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sale_day)
        - row_number() OVER (PARTITION BY customer_id, country_name ORDER BY sale_day) AS run
    FROM day_countries
)
SELECT customer_id, min(sale_day) AS valid_from,
    lead(min(sale_day)) OVER (PARTITION BY customer_id ORDER BY min(sale_day)) AS valid_to,
    country_name AS country, count(*) AS sale_days
FROM numbered GROUP BY customer_id, country_name, run
