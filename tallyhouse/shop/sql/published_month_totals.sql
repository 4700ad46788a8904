-- uses: typed_feed
SELECT
    year(day)::INTEGER AS order_year,
    month(day)::INTEGER AS order_month,
    count(*) AS row_count,
    coalesce(sum(money), 0)::DECIMAL(28, 2) AS amount_sum
FROM typed_feed
GROUP BY ALL
