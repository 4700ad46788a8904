-- uses: typed_feed
SELECT * FROM typed_feed
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, record_id) = 1
