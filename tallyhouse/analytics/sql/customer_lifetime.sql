-- uses: completed_orders
SELECT
    customer_id,
    first(order_id ORDER BY order_date, order_id) AS first_order_id,
    min(order_date) AS first_order_date,
    last(order_id ORDER BY order_date, order_id) AS last_order_id,
    max(order_date) AS last_order_date,
    (last_order_date - first_order_date)::INTEGER AS lifetime_days,
    count(*) AS total_orders,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
    lifetime_days / nullif(total_orders - 1, 0) AS mean_gap_days,
    last_order_date + floor(mean_gap_days + 0.5)::INTEGER AS predicted_next_order
FROM completed_orders
GROUP BY customer_id
