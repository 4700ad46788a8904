-- uses: finite_profiles
SELECT
    column_name,
    count(field) AS total_rows,
    count(field) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    round(count(value) * 100000 // nullif(total_rows, 0) * 0.001, 2)::DECIMAL(5, 2) AS completeness_pct,
    if(null_count = 0, 'PASS', 'FAIL') AS status,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_value,
    stddev_samp(number) AS stddev_value,
    min(value) FILTER (column_type = 'VARCHAR') AS min_text,
    max(value) FILTER (column_type = 'VARCHAR') AS max_text
FROM (DESCRIBE customer_profiles)
LEFT JOIN (
    SELECT field, value, if(field IN ('age', 'salary'), try_cast(value AS DOUBLE), NULL) AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (if(salary = 0, 0, salary) AS salary) FROM finite_profiles))
        UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
) ON field = column_name
GROUP BY column_name
