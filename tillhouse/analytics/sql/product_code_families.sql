WITH RECURSIVE named AS (
    SELECT stock_code, nullif(upper(trim(description, ' ')), '') AS name, sum(line_value) AS amount
    FROM {{ operators.sales }} GROUP BY ALL
), links AS (
    SELECT DISTINCT one.stock_code AS source, other.stock_code AS target
    FROM named AS one JOIN named AS other USING (name)
), reachable (stock_code, member) AS (
    SELECT stock_code, stock_code FROM named
    UNION
    SELECT stock_code, target FROM reachable JOIN links ON member = source
), families AS (
    SELECT stock_code, min(member) AS family_code, count(*) AS family_size
    FROM reachable GROUP BY stock_code
)
SELECT stock_code, family_code, family_size,
    round(sum(sum(amount)) OVER (PARTITION BY family_code), 2) AS family_revenue
FROM families JOIN named USING (stock_code) GROUP BY stock_code, family_code, family_size
