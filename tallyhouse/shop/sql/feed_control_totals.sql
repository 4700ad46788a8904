-- uses: typed_feed
SELECT
    count(*) AS row_count,
    coalesce(sum(15 - list_count([UNPACK(COLUMNS(*)::VARCHAR)])), 0)::BIGINT AS null_values,
    coalesce(sum(length(concat(
        order_id, customer_id, email, product_id, order_date, country, category, channel, status, notes
    ))), 0)::BIGINT AS text_chars,
    (SELECT coalesce(sum(money), 0)::DECIMAL(28, 2) FROM typed_feed) AS amount_sum,
    max(received_at) AS last_received
FROM order_feed
