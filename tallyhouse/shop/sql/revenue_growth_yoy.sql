-- uses: typed_feed
SELECT
    *,
    lag(revenue) OVER (PARTITION BY country, order_month ORDER BY order_year) AS prev_year_revenue,
    round(
        ((revenue - prev_year_revenue) * 10000000)::HUGEINT // nullif(prev_year_revenue * 100, 0)::HUGEINT * 0.001, 2
    )::DECIMAL(28, 2) AS growth_pct
FROM (
    SELECT
        country, year(day)::INTEGER AS order_year, month(day)::INTEGER AS order_month,
        coalesce(sum(money), 0)::DECIMAL(28, 2) AS revenue
    FROM typed_feed
    WHERE status = 'completed' AND day IS NOT NULL
    GROUP BY ALL
)
