-- uses: completed_orders
SELECT
    *,
    ntile(5) OVER (ORDER BY recency_days, customer_id)::INTEGER AS r_score,
    ntile(5) OVER (ORDER BY frequency DESC, customer_id)::INTEGER AS f_score,
    ntile(5) OVER (ORDER BY monetary DESC, customer_id)::INTEGER AS m_score
FROM (
    SELECT
        customer_id, customer_name,
        (DATE '2025-12-31' - max(order_date))::INTEGER AS recency_days,
        count(*) AS frequency,
        sum(total_amount)::DECIMAL(20, 2) AS monetary
    FROM completed_orders JOIN stage_customers USING (customer_id)
    GROUP BY ALL
)
