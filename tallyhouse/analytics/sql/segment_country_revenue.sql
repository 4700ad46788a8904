-- uses: completed_orders
SELECT
    row_number() OVER (ORDER BY sum(total_amount) DESC, customer_segment, country)::INTEGER AS revenue_rank,
    customer_segment, country,
    count(*) AS total_orders,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue
FROM completed_orders JOIN stage_customers USING (customer_id)
GROUP BY customer_segment, country
QUALIFY revenue_rank <= 20
