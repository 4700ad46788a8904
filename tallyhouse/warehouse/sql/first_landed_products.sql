SELECT *, row_number() OVER (
    PARTITION BY product_id ORDER BY landing_date, product_name, category, price, cost
) = 1 AS is_first
FROM landing_products
