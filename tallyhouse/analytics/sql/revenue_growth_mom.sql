-- uses: completed_orders
SELECT
    *,
    lag(revenue) OVER (ORDER BY order_month) AS prev_revenue,
    (revenue - prev_revenue)::DECIMAL(20, 2) AS revenue_change,
    round((revenue_change * 10000000)::HUGEINT // nullif(prev_revenue * 100, 0)::HUGEINT * 0.001, 2)::DECIMAL(20, 2)
        AS growth_pct
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM completed_orders GROUP BY ALL
)
