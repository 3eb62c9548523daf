WITH items AS (
    SELECT customer_id, invoice_no, stock_code, quantity, unit_price, min(invoice_date) AS sold_at
    FROM {{ operators.customer_sales }} GROUP BY ALL
), bookings AS (
    SELECT customer_id, invoice_no, min(sold_at) AS booked_at, count(*) AS lines,
        round(sum(quantity * unit_price), 2) AS amount,
        list_sort(list((stock_code, quantity, unit_price))) AS content
    FROM items GROUP BY customer_id, invoice_no
)
SELECT customer_id, invoice_no, booked_at, lag(invoice_no) OVER alike AS previous_invoice_no,
    lines, amount
FROM bookings
WINDOW alike AS (PARTITION BY customer_id, content ORDER BY booked_at, invoice_no)
QUALIFY booked_at <= lag(booked_at) OVER alike + INTERVAL 10 MINUTES
