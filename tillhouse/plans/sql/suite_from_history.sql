WITH lines AS (
    SELECT *, ingest_date = (SELECT max(ingest_date) FROM silver_lines) AS is_latest
    FROM silver_lines
    WHERE is_latest OR (
        invoice_no IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
        AND country IS NOT NULL AND coalesce(quantity > 0, true)
        AND coalesce(unit_price >= 0, true) AND coalesce(total_price >= 0, true))
), cells AS (
    SELECT ingest_date, is_latest,
        unnest(['invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date',
            'unit_price', 'customer_id', 'country', 'total_price']) AS col_name,
        unnest([invoice_no, stock_code, description, quantity::VARCHAR, invoice_date::VARCHAR,
            unit_price::VARCHAR, customer_id::VARCHAR, country, total_price::VARCHAR]) AS cell
    FROM lines
), filled AS (
    SELECT col_name, is_latest, count(cell) / count(*) AS share, count(*) - count(cell) AS empty
    FROM cells GROUP BY col_name, is_latest, ingest_date
), numbers AS (
    SELECT col_name, is_latest, try_cast(cell AS DOUBLE) AS number
    FROM cells WHERE col_name IN ('quantity', 'unit_price', 'total_price')
), ranges AS (
    SELECT col_name, min(number) AS low, max(number) AS high
    FROM numbers WHERE NOT is_latest AND isfinite(number) GROUP BY col_name
), members AS (
    SELECT col_name, bool_or(NOT is_latest) AS seen, count(*) AS uses
    FROM cells WHERE col_name IN ('country', 'stock_code') AND cell IS NOT NULL
    GROUP BY col_name, cell
)
SELECT 'expect_column_values_to_not_be_null' AS expectation_type, col_name,
    min(share) FILTER (NOT is_latest) AS mostly, NULL::DOUBLE AS min_value,
    NULL::DOUBLE AS max_value, NULL::BIGINT AS set_size,
    max(empty) FILTER (is_latest) AS violations,
    max(share) FILTER (is_latest) >= mostly AS success
FROM filled GROUP BY col_name HAVING bool_or(NOT is_latest)
UNION ALL
SELECT 'expect_column_values_to_be_between', col_name, NULL, low, high, NULL,
    count(*) FILTER (is_latest AND (number < low OR number > high)) AS outside, outside = 0
FROM ranges JOIN numbers USING (col_name) GROUP BY col_name, low, high
UNION ALL
SELECT 'expect_column_values_to_be_in_set', col_name, NULL, NULL, NULL, count(*) FILTER (seen),
    sum(if(seen, 0, uses))::BIGINT, bool_and(seen)
FROM members GROUP BY col_name HAVING bool_or(seen)
