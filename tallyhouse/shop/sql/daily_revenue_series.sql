-- uses: typed_feed
SELECT country, category, day AS order_date, sum(money)::DECIMAL(28, 2) AS revenue
FROM typed_feed
WHERE status = 'completed' AND country IS NOT NULL AND category IS NOT NULL AND money IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2, 3
