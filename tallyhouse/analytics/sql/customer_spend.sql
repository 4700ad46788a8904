-- uses: completed_orders
SELECT customer_id, customer_segment, signup_date, count(order_id) AS placed, coalesce(sum(total_amount), 0) AS spent
FROM stage_customers LEFT JOIN completed_orders USING (customer_id)
GROUP BY ALL
