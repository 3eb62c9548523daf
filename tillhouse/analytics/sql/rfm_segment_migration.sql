WITH known_then AS (
    SELECT * FROM silver_lines WHERE ingest_date <= (SELECT max(ingest_date) - 90 FROM silver_lines)
), scores AS (
    SELECT true AS is_now, * FROM {{ analytics.rfm_scores }}
    UNION ALL
    (
        WITH silver_lines AS (SELECT * FROM known_then)
        SELECT false, * FROM {{ analytics.rfm_scores }}
    )
), segments AS (
    SELECT *, CASE WHEN r_score >= 3 THEN if(f_score >= 4, 'loyal', 'occasional')
        ELSE if(f_score >= 4, 'at_risk', 'dormant') END AS name
    FROM scores
), moves AS (
    SELECT coalesce(max(name) FILTER (NOT is_now), 'new') AS from_segment,
        max(name) FILTER (is_now) AS to_segment, sum(if(is_now, 1, -1) * monetary_value) AS spent
    FROM segments GROUP BY customer_id
)
SELECT from_segment, to_segment, count(*) AS customers, round(sum(spent), 2) AS revenue_since,
    count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share
FROM moves GROUP BY from_segment, to_segment
