-- uses: stage_products
SELECT
    product_id, product_name, category, price,
    price > ALL (SELECT price FROM stage_products WHERE category = 'Books') AS above_all_books,
    price > ANY (SELECT price FROM stage_products WHERE category = 'Books') AS above_any_book
FROM stage_products
QUALIFY price = max(price) OVER (PARTITION BY category)
