-- uses: mart_customer_metrics, mart_daily_sales
SELECT
    *,
    round((raw_count - staging_count) * 100000 // nullif(raw_count, 0) * 0.001, 2)::DECIMAL(5, 2) AS loss_pct,
    raw_count > 0 AND staging_count > 0 AS has_data,
    CASE WHEN entity = 'customers' THEN staging_count * 5 > raw_count * 4 END AS loss_ok
FROM (
    SELECT
        'customers' AS entity,
        (SELECT count(*) FROM landing_customers) AS raw_count,
        (SELECT count(*) FROM stage_customers) AS staging_count,
        (SELECT count(*) FROM mart_customer_metrics) AS prod_count
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM landing_products), (SELECT count(*) FROM stage_products), 0
    UNION ALL
    SELECT
        'orders', (SELECT count(*) FROM landing_orders), (SELECT count(*) FROM stage_orders),
        (SELECT count(*) FROM mart_daily_sales)
    UNION ALL
    SELECT 'order_items', (SELECT count(*) FROM landing_order_items), (SELECT count(*) FROM stage_order_items), 0
)
