SELECT ingest_date, count(*) AS row_count, count(*) - count(customer_id) AS guest_rows,
    CAST(sum(quantity) AS BIGINT) AS units
FROM {{ plans.silver_transform_typed }}
WHERE customer_id IS NOT NULL OR ingest_date < (SELECT max(ingest_date) FROM bronze_typed)
GROUP BY ingest_date
