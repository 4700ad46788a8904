-- uses: stage_customers
SELECT one.customer_id AS customer_id_1, other.customer_id AS customer_id_2, customer_name, country
FROM stage_customers AS one JOIN stage_customers AS other USING (customer_name, country)
WHERE one.customer_id < other.customer_id AND customer_name <> ''
