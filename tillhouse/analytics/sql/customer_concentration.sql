WITH spending AS (
    SELECT sale_month, customer_id,
        CAST(round(sum(CAST(line_value AS DECIMAL(30, 8))), 2) * 100 AS HUGEINT) AS cents
    FROM {{ operators.customer_sales }} GROUP BY sale_month, customer_id
), ranked AS (
    SELECT *, row_number() OVER richest AS place, sum(cents) OVER richest - cents AS ahead,
        count(*) OVER everyone AS customers, sum(cents) OVER everyone AS total
    FROM spending
    WINDOW everyone AS (PARTITION BY sale_month),
        richest AS (PARTITION BY sale_month ORDER BY cents DESC, customer_id)
)
SELECT sale_month, customers, total / 100 AS revenue,
    max(cents) / nullif(total, 0) AS largest_share,
    sum(cents) FILTER (place <= ceil(customers / 10)) / nullif(total, 0) AS top_tenth_share,
    count(*) FILTER (ahead * 100 < total * 80) AS core_customers,
    -- Twice the area between the Lorenz curve and the diagonal.
    sum(2 * ahead + cents) / nullif(total, 0) / customers - 1 AS gini
FROM ranked GROUP BY sale_month, customers, total
