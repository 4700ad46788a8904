WITH children AS (
    SELECT 1 AS link, customer_id::VARCHAR AS key FROM landing_orders
    UNION ALL SELECT 2, order_id::VARCHAR FROM landing_order_items
    UNION ALL SELECT 3, product_id::VARCHAR FROM landing_order_items
    UNION ALL SELECT 4, customer_id FROM order_feed
    UNION ALL SELECT 5, product_id FROM order_feed
), parents AS (
    SELECT 1 AS link, customer_id::VARCHAR AS key FROM landing_customers
    UNION SELECT 2, order_id::VARCHAR FROM landing_orders
    UNION SELECT 3, product_id::VARCHAR FROM landing_products
    UNION SELECT 4, customer_id FROM customer_profiles
    UNION SELECT 5, product_id FROM product_catalog
)
SELECT
    child_table, key_column,
    count(children.link) AS child_rows,
    count(children.link) - count(children.key) AS null_keys,
    count(children.link) - count(parents.link) AS orphan_rows,
    count(DISTINCT children.key) FILTER (parents.link IS NULL) AS orphan_keys,
    if(orphan_rows = 0, 'PASS', 'FAIL') AS status
FROM (VALUES
    (1, 'landing_orders', 'customer_id'), (2, 'landing_order_items', 'order_id'),
    (3, 'landing_order_items', 'product_id'), (4, 'order_feed', 'customer_id'), (5, 'order_feed', 'product_id')
) AS links (link, child_table, key_column)
LEFT JOIN children ON children.link = links.link
LEFT JOIN parents ON parents.link = children.link AND parents.key IS NOT DISTINCT FROM children.key
GROUP BY child_table, key_column
