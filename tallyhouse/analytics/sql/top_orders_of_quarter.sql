-- uses: completed_orders
SELECT row_number() OVER (ORDER BY total_amount DESC, order_id)::INTEGER AS amount_rank, * EXCLUDE (order_status)
FROM completed_orders
WHERE total_amount > 1000 AND year(order_date) = 2025 AND quarter(order_date) = 4
QUALIFY amount_rank <= 20
