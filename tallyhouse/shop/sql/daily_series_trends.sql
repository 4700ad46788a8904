-- uses: daily_revenue_series
SELECT
    *,
    (sum(revenue) OVER series)::DECIMAL(28, 2) AS running_total,
    (avg(revenue) OVER series)::DOUBLE AS running_avg,
    count(*) OVER series AS running_count,
    avg(revenue) OVER (series ROWS 2 PRECEDING)::DOUBLE AS moving_avg_3,
    avg(revenue) OVER (series ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)::DOUBLE AS centered_avg_3,
    avg(revenue) OVER (series ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)::DOUBLE AS forward_avg_3,
    sum(revenue) OVER (series RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(28, 2) AS sum_7_days,
    sum(revenue) OVER (PARTITION BY country, category)::DECIMAL(28, 2) AS series_total,
    round((running_total * 10000000)::HUGEINT // nullif(series_total * 100, 0)::HUGEINT * 0.001, 2)::DECIMAL(28, 2)
        AS cumulative_pct
FROM daily_revenue_series
WINDOW series AS (PARTITION BY country, category ORDER BY order_date)
