WITH checked_lines AS (SELECT *, quantity * unit_price AS total_price FROM bronze_typed)
SELECT ingest_date, check_no, col_name, row_count, violations, violations = 0 AS success
FROM {{ operators.standard_check_counts }}
