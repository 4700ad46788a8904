-- uses: typed_feed
SELECT
    category,
    count(*) AS orders,
    count(*) FILTER (channel = 'Online') AS online_orders,
    count(*) FILTER (channel = 'Store') AS store_orders,
    coalesce(sum(money) FILTER (channel = 'Online'), 0)::DECIMAL(28, 2) AS online_revenue,
    coalesce(sum(money) FILTER (channel = 'Store'), 0)::DECIMAL(28, 2) AS store_revenue,
    sum(unit_money::DECIMAL(30, 2) * quantity)::DOUBLE / nullif(sum(quantity) FILTER (unit_money IS NOT NULL), 0)
        AS weighted_avg_price,
    first(product_id ORDER BY product_orders DESC, product_id) AS top_product_id,
    max(product_orders) AS top_product_orders,
    first(money ORDER BY received_at, record_id) AS first_amount,
    last(money ORDER BY received_at, record_id) AS last_amount
FROM (SELECT *, count(product_id) OVER (PARTITION BY category, product_id) AS product_orders FROM typed_feed)
GROUP BY category
