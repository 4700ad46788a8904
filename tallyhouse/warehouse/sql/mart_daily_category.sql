-- uses: sold_lines
SELECT
    order_date, category,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_items,
    round(sum(revenue), 2)::DECIMAL(20, 2) AS total_revenue,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT product_id) AS unique_products
FROM sold_lines
GROUP BY ALL
