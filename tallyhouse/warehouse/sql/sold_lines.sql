-- uses: completed_orders, priced_lines
SELECT * FROM priced_lines JOIN completed_orders USING (order_id) JOIN stage_products USING (product_id)
