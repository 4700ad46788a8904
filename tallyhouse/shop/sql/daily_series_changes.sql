-- uses: daily_revenue_series
SELECT
    country, category, order_date, revenue,
    lag(revenue) OVER series AS prev_revenue,
    lead(revenue) OVER series AS next_revenue,
    (order_date - lag(order_date) OVER series)::INTEGER AS days_since_last,
    first_value(revenue) OVER series AS first_revenue,
    last_value(revenue) OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS last_revenue,
    round(
        ((revenue - prev_revenue) * 10000000)::HUGEINT // nullif(prev_revenue * 100, 0)::HUGEINT * 0.001, 2
    )::DECIMAL(28, 2) AS change_pct,
    round(
        ((revenue - first_revenue) * 10000000)::HUGEINT // nullif(first_revenue * 100, 0)::HUGEINT * 0.001, 2
    )::DECIMAL(28, 2) AS growth_from_first,
    min(revenue) OVER series AS min_so_far,
    max(revenue) OVER series AS max_so_far,
    revenue = max_so_far AS is_new_high,
    count(*) FILTER (revenue > 1000) OVER (PARTITION BY country, category, breaks ORDER BY order_date) AS streak_length
FROM (
    SELECT *, count(*) FILTER (revenue <= 1000) OVER (PARTITION BY country, category ORDER BY order_date) AS breaks
    FROM daily_revenue_series
)
WINDOW series AS (PARTITION BY country, category ORDER BY order_date)
