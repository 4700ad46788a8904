-- uses: stage_customers
SELECT
    layer,
    count(present) AS total_rows,
    count(DISTINCT customer_id) AS unique_ids,
    count(DISTINCT email) AS unique_emails,
    total_rows - count(DISTINCT [customer_id]) FILTER (present) AS duplicate_ids,
    total_rows - count(DISTINCT [email]) FILTER (present) AS duplicate_emails,
    total_rows - count(customer_name) AS null_names,
    total_rows - count(country) AS null_countries,
    total_rows - count(*) FILTER (email LIKE '%@%') AS emails_without_at,
    total_rows - count(*) FILTER (regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'))
        AS invalid_emails,
    count(*) FILTER (regexp_full_match(customer_name, '\P{Lu}*\p{Ll}\P{Lu}*')) AS lowercase_names
FROM (VALUES ('raw'), ('staging')) AS layers (layer)
LEFT JOIN (
    SELECT 'raw' AS layer, true AS present, customer_id, customer_name, email, country FROM landing_customers
    UNION ALL
    SELECT 'staging', true, customer_id, customer_name, email, country FROM stage_customers
) USING (layer)
GROUP BY layer
