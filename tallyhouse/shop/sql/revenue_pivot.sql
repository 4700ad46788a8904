-- uses: typed_feed
SELECT
    country,
    count(*) FILTER (category = 'Electronics') AS electronics_orders,
    coalesce(sum(money) FILTER (category = 'Electronics'), 0)::DECIMAL(28, 2) AS electronics_revenue,
    count(*) FILTER (category = 'Clothing') AS clothing_orders,
    coalesce(sum(money) FILTER (category = 'Clothing'), 0)::DECIMAL(28, 2) AS clothing_revenue,
    count(*) FILTER (category = 'Books') AS books_orders,
    coalesce(sum(money) FILTER (category = 'Books'), 0)::DECIMAL(28, 2) AS books_revenue
FROM typed_feed
GROUP BY country
