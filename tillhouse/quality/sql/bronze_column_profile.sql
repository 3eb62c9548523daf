WITH cells AS (
    SELECT *, count(cell) OVER (PARTITION BY ingest_date, col_name, cell) AS occurrences
    FROM bronze_lines
    UNPIVOT INCLUDE NULLS (cell FOR col_name IN (invoice_no, stock_code, description, quantity,
        invoice_date, unit_price, customer_id, country))
)
SELECT ingest_date, col_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)) AS padded_count,
    count(DISTINCT cell) AS distinct_values, CAST(max(length(cell)) AS INTEGER) AS max_length,
    first(cell ORDER BY occurrences DESC, cell) AS top_value, max(occurrences) AS top_count
FROM cells GROUP BY ingest_date, col_name
