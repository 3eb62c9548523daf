WITH days AS (
    SELECT * FROM {{ analytics.gap_free_days }}
), baselines AS (
    SELECT today.country, today.date, today.revenue, coalesce(earlier.revenue, 0) AS baseline
    FROM (SELECT *, date - 7 * CAST(unnest(range(1, 9)) AS INTEGER) AS back FROM days) AS today
    LEFT JOIN days AS earlier ON earlier.country = today.country AND earlier.date = today.back
)
SELECT country, date, revenue, avg(baseline) AS expected, stddev_samp(baseline) AS spread,
    (revenue - expected) / spread AS z_score
FROM baselines GROUP BY country, date, revenue
HAVING count(*) FILTER (baseline > 0) >= 6 AND min(baseline) < max(baseline) AND abs(z_score) > 3
