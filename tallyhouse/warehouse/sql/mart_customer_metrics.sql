-- uses: completed_orders, priced_lines
SELECT
    customer_id, customer_name, customer_segment,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    count(DISTINCT order_id) AS total_orders,
    coalesce(sum(quantity), 0)::BIGINT AS total_items,
    round(coalesce(sum(revenue), 0), 2)::DECIMAL(20, 2) AS total_revenue,
    round((total_revenue * 1000)::HUGEINT // greatest(total_orders, 1) * 0.001, 2)::DECIMAL(20, 2) AS avg_order_value,
    (DATE '2025-12-31' - first_order_date)::INTEGER AS days_since_first_order,
    (DATE '2025-12-31' - last_order_date)::INTEGER AS days_since_last_order
FROM stage_customers LEFT JOIN completed_orders USING (customer_id) LEFT JOIN priced_lines USING (order_id)
GROUP BY 1, 2, 3
