-- uses: stage_orders
SELECT customer_id, customer_name, email, signup_date, (DATE '2025-12-31' - signup_date)::INTEGER AS days_since_signup
FROM stage_customers
WHERE customer_id NOT IN (SELECT customer_id FROM stage_orders)
