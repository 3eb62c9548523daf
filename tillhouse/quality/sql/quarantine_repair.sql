WITH lenient AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(quantity_text, ' '), '(\d{1,3}(,\d{3})+|\d+)( ?pcs)?')
            THEN TRY_CAST(regexp_replace(quantity_text, '\D', '', 'g') AS INTEGER)
        END AS units,
        CASE WHEN regexp_full_match(date_text,
                ' *(\d\d?/\d\d?/(\d\d){1,2}|\d{4}-\d\d?-\d\d?) \d\d?(:\d\d){1,2} *')
            THEN try_strptime(
                regexp_replace(trim(date_text, ' '), '/(\d\d) ', '/20\1 '),
                ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
        END AS moment,
        CASE WHEN regexp_full_match(price_text, ' *\p{Sc}?\d+(\.\d+|,\d\d?)? *')
            THEN CAST(replace(regexp_extract(price_text, '[\d.,]+'), ',', '.') AS DOUBLE)
        END AS price
    FROM {{ operators.typed_bronze_lines }}
), mended AS (
    SELECT invoice_no, stock_code, description, coalesce(quantity, units) AS quantity,
        coalesce(invoice_date, moment) AS invoice_date, coalesce(unit_price, price) AS unit_price,
        customer_id, country, ingest_date,
        coalesce(quantity, units) * coalesce(unit_price, price) AS total_price,
        if(quantity IS NULL, ['quantity'], []) || if(invoice_date IS NULL, ['invoice_date'], [])
            || if(unit_price IS NULL, ['unit_price'], []) AS repaired
    FROM lenient
)
SELECT * FROM mended
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
    AND country IS NOT NULL AND quantity > 0 AND unit_price >= 0
WINDOW line AS (PARTITION BY
    ingest_date, invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price)
QUALIFY min(len(repaired)) OVER line > 0
    AND row_number() OVER (line ORDER BY description NULLS LAST, country, repaired) = 1
