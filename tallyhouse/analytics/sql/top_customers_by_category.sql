-- uses: sold_lines
SELECT
    category,
    row_number() OVER (PARTITION BY category ORDER BY sum(revenue) DESC, customer_id)::INTEGER AS category_rank,
    customer_id, customer_name,
    round(sum(revenue), 2)::DECIMAL(20, 2) AS total_spent
FROM sold_lines JOIN stage_customers USING (customer_id)
GROUP BY category, customer_id, customer_name
QUALIFY category_rank <= 5
