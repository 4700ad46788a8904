-- uses: typed_feed, first_profiles
SELECT record_id, order_id, customer_name, amount, country AS order_country, tier AS customer_tier, status
FROM typed_feed JOIN first_profiles USING (customer_id)
WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
