-- uses: typed_feed
WITH sections AS (
    SELECT
        CASE 0 WHEN grouping(country) THEN 'country' WHEN grouping(category) THEN 'category'
            WHEN grouping(channel) THEN 'channel' WHEN grouping(day) THEN 'order_date'
            WHEN grouping(product_id) THEN 'top_product' WHEN grouping(customer_id) THEN 'top_customer'
            ELSE 'summary' END AS section,
        if(section = 'summary', 'all', coalesce(country, category, channel, day::VARCHAR, product_id, customer_id))
            AS label,
        count(*) AS orders,
        count(DISTINCT customer_id) AS customers,
        count(DISTINCT product_id) AS products,
        coalesce(sum(quantity), 0)::BIGINT AS items_sold,
        coalesce(sum(money), 0)::DECIMAL(28, 2) AS revenue,
        avg(money)::DOUBLE AS avg_order_value
    FROM typed_feed
    GROUP BY GROUPING SETS ((), country, category, channel, day, product_id, customer_id)
)
SELECT *, round(
    (revenue * 10000000)::HUGEINT // (SELECT nullif(sum(money) * 100, 0)::HUGEINT FROM typed_feed) * 0.001, 2
)::DECIMAL(20, 2) AS revenue_pct
FROM sections
WHERE section NOT LIKE 'top%' OR label IS NOT NULL
QUALIFY section NOT LIKE 'top%' OR row_number() OVER (PARTITION BY section ORDER BY revenue DESC, label) <= 10
