-- uses: sold_lines
SELECT
    order_date, product_id, product_name, category,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity,
    round(sum(revenue), 2)::DECIMAL(20, 2) AS total_revenue,
    count(DISTINCT customer_id) AS unique_customers
FROM sold_lines
GROUP BY ALL
