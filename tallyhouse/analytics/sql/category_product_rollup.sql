-- uses: sold_lines
SELECT
    CASE grouping(category, product_id) WHEN 0 THEN 'category+product_id' WHEN 1 THEN 'category' ELSE 'total' END
        AS grouped_by,
    category, product_id,
    if(product_id IS NULL, NULL, min(product_name)) AS product_name,
    sum(quantity)::BIGINT AS total_quantity,
    round(sum(revenue), 2)::DECIMAL(20, 2) AS total_revenue
FROM sold_lines
GROUP BY ROLLUP (category, product_id)
HAVING count(*) > 0
