-- The rows of the caller's relation text_lines, typed, with the delivered text beside them.
SELECT *,
    invoice_no IS NOT NULL AND stock_code IS NOT NULL
        AND invoice_date IS NOT NULL AND country IS NOT NULL AS complete,
    coalesce(quantity > 0 AND unit_price >= 0, false) AS in_range,
    quantity * unit_price AS total_price
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(quantity, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
            THEN TRY_CAST(
                regexp_extract(quantity, '-') || '0'
                    || regexp_extract(quantity, '^\s*[+-]?(\d*)', 1)
                AS INTEGER)
        END AS quantity,
        CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
        END AS invoice_date,
        CASE WHEN regexp_full_match(
                unit_price, '(?i)\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|Infinity)|NaN)\s*')
            THEN TRY_CAST(unit_price AS DOUBLE)
        END AS unit_price),
        quantity AS quantity_text, invoice_date AS date_text, unit_price AS price_text
    FROM text_lines
)
