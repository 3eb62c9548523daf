WITH steps (step, layer, stage) AS (
    VALUES (1, 'silver', 'read_bronze'), (2, 'silver', 'after_standardize'),
        (3, 'silver', 'after_drop_nulls'), (4, 'silver', 'after_numeric_rules'),
        (5, 'silver', 'after_dedup'), (6, 'silver', 'write_done'), (7, 'quality', 'write_report')
), lines AS (
    SELECT attempt_id, line_no, logged_at, min(dataset) OVER (PARTITION BY attempt_id) AS dataset,
        CASE WHEN json_valid(log_text) THEN log_text END AS event
    FROM job_logs
), moments AS (
    SELECT attempt_id, dataset, step, arg_max(logged_at, line_no) AS moment
    FROM lines JOIN steps ON layer = (event ->> '$.layer') AND stage = (event ->> '$.stage')
    GROUP BY ALL
)
SELECT began.dataset, stage, count(*) AS attempts, count(*) - count(ended.moment) AS stopped,
    avg(epoch(ended.moment - began.moment)) AS mean_seconds,
    max(epoch(ended.moment - began.moment)) AS longest_seconds
FROM moments AS began
JOIN steps ON steps.step = began.step + 1
LEFT JOIN moments AS ended ON ended.attempt_id = began.attempt_id AND ended.step = steps.step
GROUP BY ALL
