SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(coalesce(customer_id, '') = '', 'NULL_CUSTOMER', NULL),
        if(coalesce(product_id, '') = '', 'NULL_PRODUCT', NULL),
        if(amount IS NULL OR isnan(amount) OR amount <= 0, 'INVALID_AMOUNT', NULL),
        if(quantity IS NULL OR quantity <= 0, 'INVALID_QUANTITY', NULL)
    ), ''), 'VALID') AS validation_result,
    count(*) AS row_count,
    count(*) FILTER (status = 'completed') AS completed_rows,
    count(*) FILTER (status = 'failed') AS failed_rows,
    count(*) FILTER (status = 'cancelled') AS cancelled_rows,
    count(*) FILTER (amount > 500 AND NOT isnan(amount)) AS high_value_rows
FROM order_feed
GROUP BY 1
