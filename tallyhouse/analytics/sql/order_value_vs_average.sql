-- uses: stage_orders
SELECT
    order_id, total_amount,
    avg(total_amount) OVER ()::DOUBLE AS avg_order_value,
    100 * total_amount / nullif(avg_order_value, 0) AS pct_of_average
FROM stage_orders
