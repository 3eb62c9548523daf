WITH checked_lines AS (SELECT * FROM silver_lines)
SELECT ingest_date, check_no,
    CASE WHEN check_no <= 4 THEN 'expect_column_values_to_not_be_null'
        ELSE 'expect_column_values_to_be_between' END AS expectation_type,
    col_name,
    CAST(CASE WHEN check_no = 5 THEN 1 WHEN check_no > 5 THEN 0 END AS DOUBLE) AS min_value,
    violations = 0 AS success,
    max(violations) OVER (PARTITION BY ingest_date) = 0 AS suite_success
FROM {{ operators.standard_check_counts }}
