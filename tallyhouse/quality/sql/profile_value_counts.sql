SELECT
    column_name, value,
    count(*) AS row_count,
    round(count(*) * 100000 // (SELECT count(*) FROM order_feed) * 0.001, 2)::DECIMAL(5, 2) AS row_pct
FROM (SELECT country, category, channel, status, quantity::VARCHAR AS quantity FROM order_feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, value
