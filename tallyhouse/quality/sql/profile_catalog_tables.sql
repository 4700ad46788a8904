SELECT
    *,
    'SUCCESS' AS status,
    count(*) OVER own AS database_tables,
    (sum(column_count) OVER own)::BIGINT AS database_columns,
    (sum(row_count) OVER own)::BIGINT AS database_rows
FROM (VALUES
    ('retail', 'landing_customers', 7, (SELECT count(*) FROM landing_customers)),
    ('retail', 'landing_products', 6, (SELECT count(*) FROM landing_products)),
    ('retail', 'landing_orders', 6, (SELECT count(*) FROM landing_orders)),
    ('retail', 'landing_order_items', 7, (SELECT count(*) FROM landing_order_items)),
    ('hr', 'employees', 9, (SELECT count(*) FROM employees)),
    ('hr', 'employee_sales', 5, (SELECT count(*) FROM employee_sales))
) AS registered (database_name, table_name, column_count, row_count)
WINDOW own AS (PARTITION BY database_name)
