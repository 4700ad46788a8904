SELECT
    record_id, order_id,
    count(*) OVER (PARTITION BY order_id) AS copies,
    copies > 1 AS is_duplicate,
    row_number() OVER arrival = 1 AS keep_first,
    row_number() OVER arrival = copies AS keep_last,
    row_number() OVER (
        PARTITION BY order_id, customer_id, email, product_id, order_date, country, category, quantity, price, amount,
            channel, status, notes
        ORDER BY received_at, record_id
    ) > 1 AS exact_copy
FROM order_feed
WINDOW arrival AS (PARTITION BY order_id ORDER BY received_at, record_id)
