WITH layouts (suite_name, names, text_and_dates) AS (VALUES
    ('gold_daily_revenue', ['date', 'revenue', 'orders', 'customers'], 1),
    ('gold_top_products', ['stock_code', 'description', 'revenue', 'qty', 'customers'], 2),
    ('gold_country_performance', ['country', 'revenue', 'orders', 'customers'], 1),
    ('gold_customer_rfm', ['snapshot_date', 'last_order_date', 'customer_id', 'recency_days',
        'frequency_orders', 'monetary_value'], 2)
), mart_rows (ds, suite_name, numbers) AS (
    SELECT ds, 'gold_daily_revenue', [0 * year(date), revenue, orders, customers]
    FROM {{ plans.gold_daily_revenue }}
    UNION ALL
    SELECT ds, 'gold_top_products',
        [0 * length(stock_code), 0 * length(description), revenue, qty, customers]
    FROM {{ plans.gold_top_products }}
    UNION ALL
    SELECT ds, 'gold_country_performance', [0 * length(country), revenue, orders, customers]
    FROM {{ plans.gold_country_performance }}
    UNION ALL
    SELECT snapshot_date, 'gold_customer_rfm',
        [0, 0 * year(last_order_date), customer_id, recency_days, frequency_orders, monetary_value]
    FROM {{ plans.gold_customer_rfm }}
), targets AS (
    SELECT ds, suite_name, unnest(names) AS col_name,
        generate_subscripts(names, 1) > text_and_dates AS is_number
    FROM layouts, (SELECT DISTINCT ingest_date AS ds FROM silver_lines)
), cells AS (
    SELECT ds, suite_name, unnest(names) AS col_name, unnest(numbers) AS cell
    FROM mart_rows JOIN layouts USING (suite_name)
), sizes AS (
    SELECT ds, suite_name, count(*) AS size FROM mart_rows GROUP BY ds, suite_name
)
SELECT ds, suite_name, check_no, coalesce(size, 0) AS mart_rows, violations,
    coalesce(violations = 0, false) AS success
FROM {{ operators.suite_violations }} LEFT JOIN sizes USING (ds, suite_name)
