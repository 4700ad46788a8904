-- uses: stage_order_items
SELECT order_item_id, order_id, order_date, customer_name, product_name, category, quantity, unit_price, line_total
FROM stage_order_items
JOIN stage_orders USING (order_id) JOIN stage_customers USING (customer_id) JOIN stage_products USING (product_id)
