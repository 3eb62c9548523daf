-- The eight text fields of the caller's relation records (line, ...), beside its other columns.
-- A comma is put before the line, so that every field is a comma and what follows it.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: nullif(
            CASE WHEN starts_with(field, '"')
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                ELSE field
            END, '')) AS fields
    FROM records
)
SELECT * EXCLUDE (line, fields, ingest_date), fields[1] AS invoice_no, fields[2] AS stock_code,
    fields[3] AS description, fields[4] AS quantity, fields[5] AS invoice_date,
    fields[6] AS unit_price, fields[7] AS customer_id, fields[8] AS country, ingest_date
FROM split
