WITH described AS (
    SELECT 'left' AS side, column_name, column_type FROM (DESCRIBE landing_customers)
    UNION ALL SELECT 'right', column_name, column_type FROM (DESCRIBE customer_profiles)
), cells AS (
    SELECT 'left' AS side, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM landing_customers) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'right', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_profiles) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
), sides AS (
    SELECT
        side, column_name, count(value) AS non_null,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS type
    FROM described LEFT JOIN cells USING (side, column_name)
    GROUP BY ALL
)
SELECT
    column_name,
    min(type) FILTER (side = 'left') AS left_type,
    min(type) FILTER (side = 'right') AS right_type,
    CASE WHEN count(*) = 1 THEN min(side) || '_only' WHEN left_type = right_type THEN 'same' ELSE 'retyped' END
        AS drift,
    min(non_null) FILTER (side = 'left') AS left_non_null,
    min(non_null) FILTER (side = 'right') AS right_non_null
FROM sides
GROUP BY column_name
