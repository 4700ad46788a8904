-- uses: completed_orders
WITH buyers AS (
    SELECT
        customer_id,
        sum(total_amount)::DECIMAL(20, 2) AS completed_revenue,
        row_number() OVER richest AS revenue_rank,
        CASE ntile(5) OVER richest WHEN 1 THEN 'High' WHEN 5 THEN 'Low' ELSE 'Medium' END AS value_tier,
        sum(total_amount) * count(*) OVER () > sum(sum(total_amount)) OVER () AS above_average
    FROM completed_orders
    GROUP BY customer_id
    WINDOW richest AS (ORDER BY sum(total_amount) DESC, customer_id)
)
SELECT * FROM (
    SELECT
        customer_id, customer_name, customer_segment,
        count(order_id) AS total_orders,
        sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
        avg(total_amount)::DOUBLE AS avg_order_value
    FROM stage_customers LEFT JOIN stage_orders USING (customer_id)
    GROUP BY ALL
)
LEFT JOIN buyers USING (customer_id)
