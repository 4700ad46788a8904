-- uses: sold_lines
SELECT
    row_number() OVER (ORDER BY sum(revenue) DESC, product_id)::INTEGER AS revenue_rank,
    product_id, product_name, category,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity,
    round(sum(revenue), 2)::DECIMAL(20, 2) AS total_revenue
FROM sold_lines
GROUP BY product_id, product_name, category
QUALIFY revenue_rank <= 10
