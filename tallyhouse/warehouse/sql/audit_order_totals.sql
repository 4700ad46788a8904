-- uses: priced_lines
SELECT
    order_id,
    total_amount AS order_total,
    coalesce(sum(revenue), 0)::DECIMAL(28, 6) AS items_total,
    (total_amount - items_total)::DECIMAL(28, 6) AS difference
FROM stage_orders LEFT JOIN priced_lines USING (order_id)
GROUP BY 1, 2
HAVING abs(difference) > 0.01
