-- uses: stage_products
SELECT
    product_id, product_name, category, price,
    rank() OVER (ORDER BY price DESC) AS overall_rank,
    dense_rank() OVER (ORDER BY price DESC) AS overall_dense_rank,
    rank() OVER (PARTITION BY category ORDER BY price DESC) AS category_rank,
    dense_rank() OVER (PARTITION BY category ORDER BY price DESC) AS category_dense_rank
FROM stage_products
