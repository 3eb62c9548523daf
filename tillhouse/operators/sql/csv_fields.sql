WITH records AS (
    SELECT file_name, line_no, ingest_date, regexp_replace(line_text, '\r$', '') AS line
    FROM csv_lines WHERE line_no <> 1 AND NOT regexp_full_match(line_text, '\s*')
)
SELECT * FROM {{ operators.split_records }}
