-- uses: sold_lines
SELECT
    customer_id, total_orders, total_revenue, avg_order_value,
    coalesce(products, 0) AS distinct_products,
    coalesce(bought, []) AS categories,
    len(categories) >= 3 AS is_multi_category
FROM (
    SELECT
        customer_id, count(*) AS total_orders, sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
        avg(total_amount)::DOUBLE AS avg_order_value
    FROM completed_orders GROUP BY ALL
)
LEFT JOIN (
    SELECT customer_id, count(DISTINCT product_id) AS products, list_sort(list(DISTINCT category)) AS bought
    FROM sold_lines GROUP BY ALL
) USING (customer_id)
