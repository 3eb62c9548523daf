-- Violations of declared checks. The caller gives the relations targets (ds, suite_name,
-- col_name, is_number), for every column that exists, and cells (ds, suite_name, col_name, cell),
-- with a number, 0 for any other value, or null.
SELECT runs.ds, checks.suite_name, checks.check_no,
    CASE
        WHEN targets.col_name IS NULL THEN NULL
        WHEN expectation_type = 'expect_column_values_to_not_be_null'
            THEN count(cells.ds) - count(cell)
        WHEN expectation_type = 'expect_column_values_to_be_between' AND is_number
            AND coalesce(kwargs.min_value, kwargs.max_value) IS NOT NULL
            THEN count(*) FILTER (
                cell < kwargs.min_value OR (kwargs.strict_min AND cell = kwargs.min_value)
                OR cell > kwargs.max_value OR (kwargs.strict_max AND cell = kwargs.max_value))
    END AS violations
FROM (SELECT DISTINCT ds, suite_name FROM targets) AS runs
JOIN quality_suites AS checks ON checks.suite_name = runs.suite_name
LEFT JOIN targets ON targets.ds = runs.ds AND targets.suite_name = runs.suite_name
    AND targets.col_name = kwargs.col_name
LEFT JOIN cells ON cells.ds = runs.ds AND cells.suite_name = runs.suite_name
    AND cells.col_name = kwargs.col_name
GROUP BY runs.ds, checks.suite_name, checks.check_no, expectation_type, kwargs,
    targets.col_name, is_number
