WITH parsed AS (
    SELECT attempt_id, line_no, CASE WHEN json_valid(log_text) THEN log_text END AS event
    FROM job_logs
), events AS (
    SELECT attempt_id, (event ->> 'layer') || '/' || (event ->> 'stage') AS step,
        CASE WHEN json_type(event, 'rows') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(event ->> 'rows' AS BIGINT) END AS row_count,
        CASE WHEN json_type(event, 'success') = 'BOOLEAN'
            THEN (event ->> 'success') = 'true' END AS success,
        CASE WHEN regexp_full_match(event ->> 'ingest_date', '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(event ->> 'ingest_date' AS DATE) END AS run_date
    FROM parsed
    QUALIFY row_number() OVER (PARTITION BY attempt_id, step ORDER BY line_no DESC) = 1
)
SELECT attempt_id, dataset,
    max(run_date) FILTER (step = 'silver/read_bronze') AS ingest_date,
    max(row_count) FILTER (step = 'silver/read_bronze') AS read_bronze,
    max(row_count) FILTER (step = 'silver/after_standardize') AS after_standardize,
    max(row_count) FILTER (step = 'silver/after_drop_nulls') AS after_drop_nulls,
    max(row_count) FILTER (step = 'silver/after_numeric_rules') AS after_numeric_rules,
    max(row_count) FILTER (step = 'silver/after_dedup') AS after_dedup,
    count(*) FILTER (step = 'silver/write_done') > 0 AS written,
    max(success) FILTER (step = 'quality/write_report') AS passed,
    CASE WHEN NOT written THEN 'silver' WHEN passed IS NULL THEN 'validation'
        WHEN passed THEN 'gold' ELSE 'blocked' END AS next_stage
FROM events
JOIN (SELECT attempt_id, min(dataset) AS dataset FROM job_logs GROUP BY ALL) USING (attempt_id)
GROUP BY attempt_id, dataset
