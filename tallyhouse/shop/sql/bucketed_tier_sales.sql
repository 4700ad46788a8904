-- uses: typed_feed, first_profiles
SELECT
    tier,
    count(order_id) AS total_orders,
    sum(money)::DECIMAL(28, 2) AS total_sales,
    avg(money)::DOUBLE AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers
FROM typed_feed JOIN first_profiles USING (customer_id)
GROUP BY tier
