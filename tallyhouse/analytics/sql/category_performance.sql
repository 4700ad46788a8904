-- uses: sold_lines
SELECT
    category, listed_products, avg_price,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT product_id) AS unique_products,
    coalesce(sum(quantity), 0)::BIGINT AS total_items,
    round(coalesce(sum(revenue), 0), 2)::DECIMAL(20, 2) AS total_revenue,
    100 * sum(revenue - cost::DECIMAL(30, 2) * quantity)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE AS margin_pct
FROM (SELECT category, count(*) AS listed_products, avg(price)::DOUBLE AS avg_price FROM stage_products GROUP BY ALL)
LEFT JOIN sold_lines USING (category)
GROUP BY ALL
