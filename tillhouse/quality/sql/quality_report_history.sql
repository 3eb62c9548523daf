WITH reports AS (
    SELECT CASE WHEN json_valid(report_text) THEN report_text END AS report FROM quality_reports
), results AS (
    SELECT report ->> 'dataset' AS dataset, TRY_CAST(report ->> 'ingest_date' AS DATE) AS run_date,
        unnest(json_extract(report, '$.results[*]')) AS result
    FROM reports
    WHERE json_type(report, 'dataset') = 'VARCHAR'
        AND regexp_full_match(report ->> 'ingest_date', '\d{4}-\d\d-\d\d')
), entries AS (
    SELECT dataset, run_date, result ->> 'expectation_type' AS expectation_type,
        result ->> '$.kwargs.column' AS col_name, (result ->> 'success') = 'false' AS failed
    FROM results
    WHERE run_date IS NOT NULL AND json_type(result, 'expectation_type') = 'VARCHAR'
        AND json_type(result, '$.kwargs.column') = 'VARCHAR'
        AND json_type(result, 'success') = 'BOOLEAN'
)
SELECT dataset, expectation_type, col_name, count(*) AS checks,
    count(*) FILTER (failed) AS failures, max(run_date) AS last_checked,
    max(run_date) FILTER (failed) AS last_failure,
    last_failure IS NOT DISTINCT FROM last_checked AS failing_now
FROM entries GROUP BY dataset, expectation_type, col_name
