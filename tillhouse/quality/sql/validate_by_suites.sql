WITH cells AS (
    SELECT ingest_date AS ds, suite_name,
        unnest(['quantity', 'unit_price', 'customer_id', 'total_price', 'invoice_no', 'stock_code',
            'description', 'country', 'invoice_date', 'ingest_date']) AS col_name,
        unnest([quantity, unit_price, customer_id, total_price, 0 * length(invoice_no),
            0 * length(stock_code), 0 * length(description), 0 * length(country),
            0 * year(invoice_date), 0]) AS cell
    FROM silver_lines,
        (SELECT DISTINCT suite_name FROM quality_suites WHERE starts_with(suite_name, 'silver'))
), targets AS (
    SELECT DISTINCT ds, suite_name, col_name,
        col_name IN ('quantity', 'unit_price', 'customer_id', 'total_price') AS is_number
    FROM cells
)
SELECT ingest_date, suite_name, check_no, row_count, violations,
    coalesce(violations = 0, false) AS success,
    bool_and(success) OVER (PARTITION BY ingest_date, suite_name) AS suite_success
FROM {{ operators.suite_violations }}
JOIN (SELECT ingest_date, count(*) AS row_count FROM silver_lines GROUP BY ALL) ON ds = ingest_date
