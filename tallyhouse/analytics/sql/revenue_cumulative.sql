-- uses: completed_orders
SELECT
    *,
    sum(daily_revenue) OVER (ORDER BY order_date)::DECIMAL(20, 2) AS cumulative_revenue,
    avg(daily_revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING)::DOUBLE AS moving_avg_7
FROM (SELECT order_date, sum(total_amount)::DECIMAL(20, 2) AS daily_revenue FROM completed_orders GROUP BY ALL)
