-- uses: stage_order_items
SELECT *, unit_price::DECIMAL(30, 2) * quantity * (100 - discount_percent) * 0.01 AS revenue FROM stage_order_items
