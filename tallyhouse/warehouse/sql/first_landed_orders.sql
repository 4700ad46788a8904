SELECT *, row_number() OVER (
    PARTITION BY order_id ORDER BY landing_date, customer_id, order_date, order_status, total_amount
) = 1 AS is_first
FROM landing_orders
