-- uses: typed_feed, first_profiles
SELECT
    *,
    rank() OVER (PARTITION BY city ORDER BY total_revenue DESC)::INTEGER AS rank_in_city,
    sum(total_revenue) OVER (PARTITION BY city)::DECIMAL(28, 2) AS city_total_revenue,
    100 * total_revenue::DOUBLE / nullif(city_total_revenue, 0)::DOUBLE AS revenue_percentage
FROM (
    SELECT
        customer_id, customer_name AS name, city, tier,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT product_id) AS unique_products,
        coalesce(sum(money), 0)::DECIMAL(28, 2) AS total_revenue,
        avg(money)::DOUBLE AS avg_revenue,
        max(day) AS last_order_date
    FROM typed_feed JOIN first_profiles USING (customer_id) SEMI JOIN product_catalog USING (product_id)
    WHERE status = 'completed' AND city IN ('Hanoi', 'HCM') AND age >= 25
    GROUP BY ALL
)
QUALIFY rank_in_city <= 100
