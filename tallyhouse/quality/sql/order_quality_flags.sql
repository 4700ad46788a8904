-- uses: typed_feed
SELECT
    record_id,
    order_id IS NULL OR customer_id IS NULL OR email IS NULL OR amount IS NULL OR order_date IS NULL
        OR status IS NULL OR country IS NULL AS has_null,
    regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') AS is_valid_email,
    amount BETWEEN 0 AND 100000 AS is_valid_amount,
    status IN ('pending', 'completed', 'cancelled') AS is_valid_status,
    country IN ('USA', 'UK', 'Canada') AS is_valid_country,
    day IS NOT NULL AS is_valid_date,
    day > DATE '2024-12-31' AS is_future_date,
    (status = 'completed' AND amount <= 0) IS NOT TRUE AS is_consistent,
    (NOT has_null AND NOT is_future_date AND is_valid_email AND is_valid_amount AND is_valid_status
        AND is_valid_country AND is_valid_date) IS TRUE AS is_quality_pass
FROM typed_feed
