SELECT
    *,
    row_count / sum(row_count) OVER own AS row_share,
    row_count / avg(row_count) OVER own AS skew_ratio,
    rank() OVER (own ORDER BY row_count DESC) AS frequency_rank
FROM (
    SELECT 'product_id' AS key_name, product_id AS key_value, count(*) AS row_count FROM landing_order_items GROUP BY 2
    UNION ALL
    SELECT 'customer_id', customer_id, count(*) FROM landing_orders GROUP BY 2
)
WINDOW own AS (PARTITION BY key_name)
