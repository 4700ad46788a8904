SELECT customer_id, name AS customer_name, country AS home_country, city, tier, age, salary
FROM customer_profiles
QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
