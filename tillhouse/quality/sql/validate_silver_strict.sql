WITH keyed AS (
    SELECT *, CASE
        WHEN coalesce(invoice_no, stock_code) IS NOT NULL OR invoice_date IS NOT NULL
            OR coalesce(customer_id, quantity, unit_price) IS NOT NULL
        THEN (invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price)
    END AS line_key
    FROM silver_lines
), counted AS (
    SELECT ingest_date, count(*) AS row_count, [
        count(*) - count(invoice_no),
        count(*) - count(stock_code),
        count(*) - count(invoice_date),
        count(*) - count(country),
        count(*) FILTER (quantity < 1),
        count(*) FILTER (unit_price < 0),
        count(*) FILTER (total_price < 0),
        CAST(count(*) < 1 AS BIGINT),
        count(line_key) - count(DISTINCT line_key),
        count(*) FILTER (starts_with(invoice_no, 'C')),
        count(*) FILTER (total_price < unit_price),
        greatest(count(*) - count(customer_id) - count(*) // 4, 0),
        greatest(count(*) FILTER (unit_price = 0) - count(unit_price) // 100, 0),
        greatest(
            count(*) FILTER (length(description) NOT BETWEEN 1 AND 100)
                - count(description) // 1000, 0),
        least(count(*) FILTER (unit_price > 100000), 1)
    ] AS counts
    FROM keyed GROUP BY ingest_date
), checks AS (
    SELECT ingest_date, unnest(range(1, 16)) AS check_no,
        unnest([
            'invoice_no', 'stock_code', 'invoice_date', 'country', 'quantity', 'unit_price',
            'total_price', NULL,
            'invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price',
            'invoice_no', 'total_price, unit_price', 'customer_id', 'unit_price', 'description',
            'unit_price'
        ]) AS col_name,
        row_count, unnest(counts) AS violations
    FROM counted
)
SELECT *, violations = 0 AS success,
    bool_and(success) OVER (PARTITION BY ingest_date) AS suite_success
FROM checks
