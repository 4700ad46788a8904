-- A double is rounded as the decimal digits that it prints as.
SELECT
    *,
    if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d'), try_cast(order_date AS DATE), NULL) AS day,
    try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS money,
    try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS unit_money
FROM order_feed
