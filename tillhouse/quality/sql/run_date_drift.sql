WITH cells AS (
    SELECT ingest_date, unnest(['country', 'stock_code', 'customer_id', 'quantity']) AS col_name,
        unnest([country, stock_code, CAST(customer_id AS VARCHAR), CAST(quantity AS VARCHAR)])
            AS cell
    FROM silver_lines
), runs AS (
    SELECT ingest_date, lag(ingest_date) OVER by_date AS previous_date,
        count(*) AS size, lag(count(*)) OVER by_date AS previous_size
    FROM silver_lines GROUP BY ingest_date WINDOW by_date AS (ORDER BY ingest_date)
), shares AS (
    SELECT runs.ingest_date, col_name, previous_date,
        count(*) FILTER (cells.ingest_date = runs.ingest_date) / size AS share_now,
        count(*) FILTER (cells.ingest_date = previous_date) / previous_size AS share_before
    FROM runs JOIN cells ON cells.ingest_date BETWEEN previous_date AND runs.ingest_date
    GROUP BY runs.ingest_date, col_name, previous_date, cell, size, previous_size
)
SELECT ingest_date, col_name, previous_date, sum(abs(share_now - share_before)) / 2 AS distance,
    count(*) FILTER (share_before = 0) AS new_values, count(*) FILTER (share_now = 0) AS lost_values
FROM shares GROUP BY ALL
