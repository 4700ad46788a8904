-- uses: typed_feed, first_profiles
SELECT
    tier,
    (row_number() OVER largest)::INTEGER AS tier_rank,
    record_id, order_id, customer_name,
    money AS amount,
    (sum(money) OVER largest)::DECIMAL(28, 2) AS running_total
FROM typed_feed JOIN first_profiles USING (customer_id)
WHERE status = 'completed' AND money IS NOT NULL
WINDOW largest AS (PARTITION BY tier ORDER BY money DESC, record_id)
QUALIFY tier_rank <= 3
