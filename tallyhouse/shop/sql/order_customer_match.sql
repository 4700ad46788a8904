SELECT
    record_id, row_id,
    CASE WHEN row_id IS NULL THEN 'order_only' WHEN record_id IS NULL THEN 'customer_only' ELSE 'both' END
        AS match_kind,
    customer_id, order_id, name AS customer_name
FROM order_feed FULL JOIN customer_profiles USING (customer_id)
