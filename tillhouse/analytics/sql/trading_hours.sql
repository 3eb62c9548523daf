WITH invoices AS (
    SELECT min(invoice_date) AS ordered_at, sum(CAST(line_value AS DECIMAL(38, 8))) AS amount
    FROM {{ operators.sales }} GROUP BY invoice_no
), hourly AS (
    SELECT CAST(ordered_at AS DATE) AS day, CAST(hour(ordered_at) AS INTEGER) AS hour,
        count(*) AS placed, sum(amount) AS amount
    FROM invoices GROUP BY ALL
)
SELECT CAST(isodow(day) AS INTEGER) AS weekday, hour, count(*) AS trading_days,
    CAST(sum(placed) AS BIGINT) AS orders, CAST(round(sum(amount), 2) AS DOUBLE) AS revenue,
    max(placed) AS peak_orders, first(day ORDER BY placed DESC, day) AS peak_date
FROM hourly GROUP BY ALL
