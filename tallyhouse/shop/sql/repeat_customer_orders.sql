-- uses: first_profiles
SELECT
    record_id, order_id, customer_id, customer_name, tier,
    count(order_id) OVER (PARTITION BY customer_id) AS order_count,
    amount
FROM order_feed JOIN first_profiles USING (customer_id)
QUALIFY order_count > 1
