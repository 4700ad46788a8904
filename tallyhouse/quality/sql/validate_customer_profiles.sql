-- uses: finite_profiles
SELECT
    rule_name,
    CASE rule_name
        WHEN 'no_nulls_nickname' THEN 'FAIL'
        WHEN 'completeness_phone' THEN if(failed_rows * 20 <= total, 'PASS', 'FAIL')
        ELSE if(failed_rows = 0, 'PASS', 'FAIL') END AS status,
    failed_rows,
    coalesce(if(rule_name = 'allowed_values_status', (
        SELECT list_sort(list(DISTINCT p.status))[:5] FROM customer_profiles AS p
        WHERE p.status NOT IN ('active', 'inactive', 'suspended')
    ), NULL), []) AS examples
FROM (
    SELECT
        count(*) AS total,
        total - count(customer_id) AS no_nulls_customer_id,
        total - count(name) AS no_nulls_name,
        total - count(email) AS no_nulls_email,
        0::BIGINT AS no_nulls_nickname,
        total - count(phone) AS completeness_phone,
        total - count(DISTINCT [customer_id]) AS unique_customer_id,
        total - count(DISTINCT [customer_id, email]) AS primary_key,
        total - count(*) FILTER (regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'))
            AS email_format,
        total - count(*) FILTER (regexp_full_match(phone, '\+?[0-9\s\v()-]{10,}')) AS phone_format,
        0::BIGINT AS data_type_age,
        count(*) FILTER (age NOT BETWEEN 0 AND 120) AS value_range_age,
        total - count(*) FILTER (status IN ('active', 'inactive', 'suspended')) AS allowed_values_status,
        count(*) FILTER (registered > last_login::DATE) AS date_order
    FROM finite_profiles
) UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE (total))))
