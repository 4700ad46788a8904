SELECT *, if(
    regexp_full_match(order_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
    try_cast(order_timestamp AS TIMESTAMP),
    NULL
) AS moment
FROM basket_orders
