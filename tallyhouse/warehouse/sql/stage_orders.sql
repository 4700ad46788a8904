-- uses: first_landed_orders, stage_customers
SELECT order_id, customer_id, order_date, order_status, total_amount
FROM first_landed_orders
WHERE is_first AND order_id IS NOT NULL AND order_date IS NOT NULL AND total_amount >= 0
    AND order_status IN ('completed', 'pending', 'cancelled', 'returned')
    AND customer_id IN (SELECT customer_id FROM stage_customers)
