-- uses: sold_lines
SELECT section, label, entity_id::BIGINT AS entity_id, round(metric, 2)::DECIMAL(20, 2) AS metric_value
FROM (
    SELECT 'total' AS section, 'revenue' AS label, NULL AS entity_id, coalesce(sum(revenue), 0) AS metric
    FROM sold_lines
    UNION ALL SELECT 'total', 'orders', NULL, count(DISTINCT order_id) FROM sold_lines
    UNION ALL SELECT 'total', 'customers', NULL, count(DISTINCT customer_id) FROM sold_lines
    UNION ALL (
        SELECT 'top_customer', customer_name, customer_id, sum(revenue)
        FROM sold_lines JOIN stage_customers USING (customer_id) GROUP BY 2, 3 ORDER BY 4 DESC, 3 LIMIT 10
    )
    UNION ALL (
        SELECT 'top_product', product_name, product_id, sum(revenue)
        FROM sold_lines GROUP BY 2, 3 ORDER BY 4 DESC, 3 LIMIT 10
    )
    UNION ALL SELECT 'category', category, NULL, sum(revenue) FROM sold_lines GROUP BY 2
    UNION ALL SELECT 'month', strftime(order_date, '%Y-%m'), NULL, sum(revenue) FROM sold_lines GROUP BY 2
    UNION ALL SELECT 'segment', customer_segment, NULL, count(*) FROM stage_customers GROUP BY 2
)
