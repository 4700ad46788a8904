-- uses: stage_order_items
SELECT rule_no, rule_name, violations, violations = 0 AS passed
FROM (VALUES
    (1, 'duplicate_customer_id', (SELECT count(*) - count(DISTINCT customer_id) FROM stage_customers)),
    (2, 'duplicate_email', (SELECT count(*) - count(DISTINCT email) FROM stage_customers)),
    (3, 'null_email', (SELECT count(*) FROM stage_customers WHERE email IS NULL)),
    (4, 'malformed_email', (SELECT count(*) FROM stage_customers WHERE email NOT LIKE '%@%.%')),
    (5, 'negative_price', (SELECT count(*) FROM stage_products WHERE price < 0)),
    (6, 'zero_price', (SELECT count(*) FROM stage_products WHERE price = 0)),
    (7, 'order_without_customer', (SELECT count(*) FROM stage_orders ANTI JOIN stage_customers USING (customer_id))),
    (8, 'item_without_order', (SELECT count(*) FROM stage_order_items ANTI JOIN stage_orders USING (order_id))),
    (9, 'item_without_product', (SELECT count(*) FROM stage_order_items ANTI JOIN stage_products USING (product_id))),
    (10, 'future_order', (SELECT count(*) FROM stage_orders WHERE order_date > DATE '2025-12-31')),
    (11, 'bad_discount', (SELECT count(*) FROM stage_order_items WHERE discount_percent NOT BETWEEN 0 AND 100)),
    (12, 'bad_segment', (
        SELECT count(*) FROM stage_customers WHERE customer_segment NOT IN ('Premium', 'Standard', 'Basic'))),
    (13, 'bad_status', (
        SELECT count(*) FROM stage_orders WHERE order_status NOT IN ('completed', 'pending', 'cancelled', 'returned'))),
    (14, 'bad_category', (
        SELECT count(*) FROM stage_products
        WHERE category NOT IN ('Electronics', 'Clothing', 'Food', 'Books', 'Home', 'Sports', 'Toys'))),
    (15, 'future_signup', (SELECT count(*) FROM stage_customers WHERE signup_date > DATE '2025-12-31')),
    (16, 'old_order', (SELECT count(*) FROM stage_orders WHERE order_date < DATE '2020-01-01')),
    (17, 'duplicate_product_id', (SELECT count(*) - count(DISTINCT product_id) FROM stage_products)),
    (18, 'duplicate_order_id', (SELECT count(*) - count(DISTINCT order_id) FROM stage_orders)),
    (19, 'missing_required',
        (SELECT count(*) FROM stage_customers WHERE list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < 6)
        + (SELECT count(*) FROM stage_products WHERE list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < 5)
        + (SELECT count(*) FROM stage_orders WHERE list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < 5)
        + (SELECT count(*) FROM stage_order_items WHERE list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < 7))
) AS rules (rule_no, rule_name, violations)
