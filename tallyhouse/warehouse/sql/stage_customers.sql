-- uses: first_landed_customers
SELECT
    customer_id,
    coalesce(array_to_string(list_transform(
        regexp_extract_all(customer_name, '[^\t-\r\x{85}\pZ]+'), lambda word: upper(word[1]) || lower(word[2:])
    ), ' '), '') AS customer_name,
    email,
    coalesce(country, 'Unknown') AS country,
    signup_date,
    coalesce(customer_segment, 'Standard') AS customer_segment
FROM first_landed_customers AS landed
WHERE is_first AND customer_id IS NOT NULL AND landed.customer_name IS NOT NULL AND signup_date IS NOT NULL
    AND regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
QUALIFY customer_id = min(customer_id) OVER (PARTITION BY email)
