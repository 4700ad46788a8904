-- uses: stage_customers
SELECT
    customer_id, customer_name, country,
    min(customer_id) OVER same_name AS first_customer_id,
    count(*) OVER same_name AS namesakes
FROM stage_customers
WHERE customer_name <> ''
WINDOW same_name AS (PARTITION BY customer_name, country)
QUALIFY namesakes > 1
