SELECT
    record_id,
    count(listed.product_id) AS cheaper_products,
    min({'cheapness': -unit_price, 'id': listed.product_id}).id AS best_product_id,
    max(unit_price) AS best_price
FROM order_feed LEFT JOIN product_catalog AS listed ON unit_price < if(isnan(amount), NULL, amount)
GROUP BY record_id
