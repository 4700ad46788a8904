SELECT
    order_id,
    unnest(range(greatest(len(products), len(prices))))::INTEGER AS line_no,
    customer_id,
    unnest(products) AS product,
    unnest(prices) AS price
FROM basket_orders
WHERE products IS NOT NULL AND prices IS NOT NULL
