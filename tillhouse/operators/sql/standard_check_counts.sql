-- Violations of the seven standard checks in the caller's relation checked_lines.
SELECT ingest_date, row_count, unnest([1, 2, 3, 4, 5, 6, 7]) AS check_no,
    unnest(['invoice_no', 'stock_code', 'invoice_date', 'country',
        'quantity', 'unit_price', 'total_price']) AS col_name,
    unnest(counts) AS violations
FROM (
    SELECT ingest_date, count(*) AS row_count, [
        count(*) - count(invoice_no), count(*) - count(stock_code),
        count(*) - count(invoice_date), count(*) - count(country),
        count(*) FILTER (quantity < 1), count(*) FILTER (unit_price < 0),
        count(*) FILTER (total_price < 0)] AS counts
    FROM checked_lines GROUP BY ingest_date
)
