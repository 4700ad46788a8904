-- uses: stage_order_items
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders
    FROM (SELECT DISTINCT order_id, product_id FROM stage_order_items)
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS orders_together,
    count(*) / min(a.holders) AS confidence_a_to_b,
    count(*) / min(b.holders) AS confidence_b_to_a
FROM held AS a JOIN held AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
