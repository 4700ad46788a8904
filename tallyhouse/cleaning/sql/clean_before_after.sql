-- uses: clean_customer_profiles
WITH sides AS (
    SELECT true AS is_before, customer_id, name, email, age, salary, registration_date, country FROM finite_profiles
    UNION ALL
    SELECT false, customer_id, name, email, age, salary, registration_date::VARCHAR, country
    FROM clean_customer_profiles
), flags AS (
    SELECT
        is_before,
        true AS rows,
        COLUMNS(* EXCLUDE (is_before)) IS NULL AS "null_\0",
        row_number() OVER (PARTITION BY is_before, customer_id) > 1 AS duplicate_ids,
        age NOT BETWEEN 0 AND 120 AS age_out_of_range,
        salary < 0 AS negative_salary
    FROM (FROM sides UNION ALL BY NAME SELECT NULL::BOOLEAN AS is_before)
)
SELECT
    metric,
    count(*) FILTER (applies AND is_before) AS before_count,
    count(*) FILTER (applies AND NOT is_before) AS after_count
FROM flags UNPIVOT INCLUDE NULLS (applies FOR metric IN (COLUMNS(* EXCLUDE (is_before))))
GROUP BY metric
