SELECT 'silver' AS layer,
    unnest(['read_bronze', 'after_standardize', 'after_drop_nulls', 'after_numeric_rules',
        'after_dedup']) AS stage,
    ingest_date,
    unnest([count(*), count(*), count(*) FILTER (complete), count(*) FILTER (complete AND in_range),
        count(DISTINCT (invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price))
            FILTER (complete AND in_range)]) AS row_count
FROM {{ operators.typed_bronze_lines }} GROUP BY ingest_date
