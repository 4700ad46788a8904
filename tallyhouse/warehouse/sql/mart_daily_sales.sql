-- uses: sold_lines
-- Decimal division gives a double here, so rounded quotients are taken in whole thousandths.
SELECT
    order_date,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_items,
    round(sum(revenue), 2)::DECIMAL(20, 2) AS total_revenue,
    count(DISTINCT customer_id) AS total_customers,
    round((sum(revenue) * 1000000)::HUGEINT // (total_orders * 1000) * 0.001, 2)::DECIMAL(20, 2) AS avg_order_value
FROM sold_lines
GROUP BY order_date
