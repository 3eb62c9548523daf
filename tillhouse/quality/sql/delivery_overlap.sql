WITH runs AS (
    SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS previous_date
    FROM silver_lines GROUP BY ingest_date
), lines AS (
    SELECT ingest_date, CAST(invoice_date AS DATE) AS day, ingest_date = min(ingest_date) OVER (
        PARTITION BY invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price
    ) AS is_new
    FROM silver_lines
    GROUP BY ingest_date, invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price
)
SELECT ingest_date, count(*) AS lines, count(*) FILTER (NOT is_new) AS resent_lines,
    count(*) FILTER (is_new) AS new_lines,
    count(*) FILTER (is_new AND day < previous_date) AS late_lines,
    count(*) FILTER (is_new AND day > ingest_date) AS future_lines,
    CAST(max(ingest_date - day) FILTER (is_new) AS INTEGER) AS max_delay_days
FROM lines JOIN runs USING (ingest_date) GROUP BY ingest_date
