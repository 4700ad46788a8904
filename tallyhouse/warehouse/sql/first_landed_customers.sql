SELECT *, row_number() OVER (
    PARTITION BY customer_id ORDER BY landing_date, customer_name, email, country, signup_date, customer_segment
) = 1 AS is_first
FROM landing_customers
