-- uses: first_landed_order_items, stage_orders, stage_products
SELECT
    order_item_id, order_id, product_id, quantity, unit_price, discount_percent,
    round(unit_price::DECIMAL(30, 2) * quantity * (100 - discount_percent) * 0.01, 2)::DECIMAL(20, 2) AS line_total
FROM first_landed_order_items
WHERE is_first AND order_item_id IS NOT NULL AND quantity > 0 AND unit_price >= 0
    AND discount_percent BETWEEN 0 AND 100
    AND order_id IN (SELECT order_id FROM stage_orders)
    AND product_id IN (SELECT product_id FROM stage_products)
