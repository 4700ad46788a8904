-- uses: stage_order_items
SELECT
    order_id,
    if(order_status = 'returned', 'dropped', 'lines_added') AS change_kind,
    order_status,
    count(discount_percent) AS lines_before,
    if(order_status = 'returned', 0, count(revenue)) AS lines_after,
    coalesce(round(sum(revenue) FILTER (discount_percent IS NOT NULL), 2), 0)::DECIMAL(20, 2) AS revenue_before,
    if(order_status = 'returned', 0, round(sum(revenue), 2))::DECIMAL(20, 2) AS revenue_after
FROM stage_orders
LEFT JOIN (
    SELECT
        order_id, discount_percent,
        unit_price::DECIMAL(30, 2) * quantity * (100 - coalesce(discount_percent, 0)) * 0.01 AS revenue
    FROM first_landed_order_items
    WHERE is_first AND order_item_id IS NOT NULL AND quantity > 0 AND unit_price >= 0
        AND coalesce(discount_percent, 0) BETWEEN 0 AND 100 AND product_id IN (SELECT product_id FROM stage_products)
) USING (order_id)
GROUP BY order_id, order_status
HAVING order_status = 'returned' OR lines_after > lines_before
