SELECT *, row_number() OVER (
    PARTITION BY order_item_id ORDER BY landing_date, order_id, product_id, quantity, unit_price, discount_percent
) = 1 AS is_first
FROM landing_order_items
