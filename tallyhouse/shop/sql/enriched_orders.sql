-- uses: first_profiles
SELECT
    record_id, order_id, order_date, customer_id,
    coalesce(customer_name, 'Unknown') AS customer_name,
    coalesce(home_country, 'Unknown') AS country,
    coalesce(tier, 'Unknown') AS customer_tier,
    CASE order_feed.country WHEN 'USA' THEN 'US' WHEN 'UK' THEN 'GB' WHEN 'Germany' THEN 'DE' WHEN 'France' THEN 'FR'
        WHEN 'Canada' THEN 'CA' WHEN 'Japan' THEN 'JP' WHEN 'Australia' THEN 'AU' ELSE 'UNKNOWN' END AS country_code,
    product_id,
    coalesce(product_name, 'Unknown') AS product_name,
    coalesce(product_catalog.category, 'Unknown') AS category,
    quantity, amount,
    quantity * unit_price AS calculated_amount
FROM order_feed LEFT JOIN first_profiles USING (customer_id) LEFT JOIN product_catalog USING (product_id)
