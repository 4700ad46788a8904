-- uses: stage_orders
SELECT order_id, customer_id, order_date, signup_date, (signup_date - order_date)::INTEGER AS days_early
FROM stage_orders JOIN stage_customers USING (customer_id)
WHERE order_date < signup_date
