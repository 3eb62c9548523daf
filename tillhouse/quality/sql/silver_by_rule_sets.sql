-- The rules stay data here: every row carries its values in maps that the rules look up.
WITH lines AS (
    SELECT ingest_date,
        MAP {'invoice_no': invoice_no, 'stock_code': stock_code, 'description': description,
            'quantity': CAST(quantity AS VARCHAR), 'invoice_date': CAST(invoice_date AS VARCHAR),
            'unit_price': CAST(unit_price + 0.0 AS VARCHAR), 'customer_id': customer_id,
            'country': country, 'ingest_date': CAST(ingest_date AS VARCHAR),
            'total_price': CAST(total_price + 0.0 AS VARCHAR)} AS texts,
        MAP {'quantity': quantity, 'unit_price': unit_price, 'total_price': total_price} AS numbers
    FROM {{ operators.typed_bronze_lines }}
), judged AS (
    SELECT rule_set, ingest_date,
        coalesce(drop_if_null, []) AS required, coalesce(numeric_constraints, []) AS limits,
        coalesce(dedup_keys, []) AS keys,
        [name FOR name IN required || keys IF map_contains(texts, name) IS NOT TRUE] = []
            AND len([rule FOR rule IN limits IF (map_contains(numbers, rule.col_name)
                AND rule.op IN ('gt', 'gte', 'lt', 'lte')
                AND rule.threshold IS NOT NULL) IS NOT TRUE]) = 0 AS valid,
        [name FOR name IN required IF texts[name] IS NULL] = [] AS complete,
        complete AND len([rule FOR rule IN limits IF (CASE rule.op
            WHEN 'gt' THEN numbers[rule.col_name] > rule.threshold
            WHEN 'gte' THEN numbers[rule.col_name] >= rule.threshold
            WHEN 'lt' THEN numbers[rule.col_name] < rule.threshold
            WHEN 'lte' THEN numbers[rule.col_name] <= rule.threshold END) IS NOT TRUE]) = 0 AS kept,
        [texts[name] FOR name IN keys] AS line_key
    FROM lines, rule_sets
)
SELECT rule_set, ingest_date, valid,
    CASE WHEN valid THEN count(*) FILTER (complete) END AS after_drop_nulls,
    CASE WHEN valid THEN count(*) FILTER (kept) END AS after_numeric_rules,
    CASE WHEN NOT valid THEN NULL WHEN keys = [] THEN count(*) FILTER (kept)
        ELSE count(DISTINCT line_key) FILTER (kept) END AS after_dedup
FROM judged GROUP BY rule_set, ingest_date, valid, keys
