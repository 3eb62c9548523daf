SELECT * EXCLUDE (total),
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // total AS INTEGER) AS r_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY frequency_orders) - 1) // total AS INTEGER) AS f_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY monetary_value) - 1) // total AS INTEGER) AS m_score,
    concat(r_score, f_score, m_score) AS segment
FROM (SELECT *, count(*) OVER () AS total FROM {{ analytics.lifetime_measures }})
