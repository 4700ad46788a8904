-- uses: stage_order_items
SELECT entity, outcome, count(*) AS row_count
FROM (
    SELECT 'customers' AS entity, CASE
        WHEN NOT is_first THEN 'duplicate'
        WHEN customer_id IS NULL OR customer_name IS NULL OR email IS NULL OR signup_date IS NULL THEN 'missing_value'
        WHEN NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') THEN 'invalid_email'
        WHEN customer_id NOT IN (SELECT customer_id FROM stage_customers) THEN 'duplicate_email'
        ELSE 'staged' END AS outcome
    FROM first_landed_customers
    UNION ALL
    SELECT 'products', CASE
        WHEN NOT is_first THEN 'duplicate'
        WHEN product_id IS NULL OR product_name IS NULL OR category IS NULL OR price IS NULL OR cost IS NULL
            THEN 'missing_value'
        WHEN price < 0 OR cost < 0 THEN 'invalid_value'
        ELSE 'staged' END
    FROM first_landed_products
    UNION ALL
    SELECT 'orders', CASE
        WHEN NOT is_first THEN 'duplicate'
        WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR order_status IS NULL
            OR total_amount IS NULL THEN 'missing_value'
        WHEN total_amount < 0 OR order_status NOT IN ('completed', 'pending', 'cancelled', 'returned')
            THEN 'invalid_value'
        WHEN customer_id NOT IN (SELECT customer_id FROM stage_customers) THEN 'orphan'
        ELSE 'staged' END
    FROM first_landed_orders
    UNION ALL
    SELECT 'order_items', CASE
        WHEN NOT is_first THEN 'duplicate'
        WHEN order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
            OR unit_price IS NULL OR discount_percent IS NULL THEN 'missing_value'
        WHEN quantity <= 0 OR unit_price < 0 OR discount_percent NOT BETWEEN 0 AND 100 THEN 'invalid_value'
        WHEN order_id NOT IN (SELECT order_id FROM stage_orders)
            OR product_id NOT IN (SELECT product_id FROM stage_products) THEN 'orphan'
        ELSE 'staged' END
    FROM first_landed_order_items
)
GROUP BY ALL
