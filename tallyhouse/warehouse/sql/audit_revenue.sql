-- uses: mart_daily_sales
SELECT
    coalesce(order_date::VARCHAR, 'total') AS scope,
    coalesce(sum(charged), 0)::DECIMAL(20, 2) AS order_revenue,
    coalesce(sum(earned), 0)::DECIMAL(28, 6) AS line_revenue,
    coalesce(sum(total_revenue), 0)::DECIMAL(20, 2) AS mart_revenue,
    count(*) = count(total_revenue) AS in_mart,
    abs(order_revenue - mart_revenue) < if(order_date IS NULL, 0.01, 0.010001) AS orders_match,
    abs(line_revenue - mart_revenue) < if(order_date IS NULL, 0.01, 0.010001) AS lines_match
FROM (SELECT order_date, sum(total_amount) AS charged FROM completed_orders GROUP BY 1)
LEFT JOIN (SELECT order_date, sum(revenue) AS earned FROM sold_lines GROUP BY 1) USING (order_date)
LEFT JOIN mart_daily_sales USING (order_date)
GROUP BY ROLLUP (order_date)
