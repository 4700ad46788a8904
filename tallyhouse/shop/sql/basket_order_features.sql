-- uses: timed_baskets
SELECT
    order_id,
    if(list_count(amounts) = len(amounts), coalesce(list_sum(amounts), 0), NULL)::DECIMAL(28, 2) AS total_amount,
    list_min(amounts) AS min_price,
    list_max(amounts) AS max_price,
    len(products)::INTEGER AS num_products,
    total_amount::DOUBLE / nullif(num_products, 0) AS avg_price,
    CASE WHEN total_amount < 200 THEN 'Low' WHEN total_amount < 400 THEN 'Medium' WHEN total_amount >= 400 THEN 'High'
        END AS amount_category,
    moment AS order_datetime,
    moment::DATE AS order_date,
    year(moment)::INTEGER AS order_year,
    month(moment)::INTEGER AS order_month
FROM (
    SELECT *, list_transform(prices, lambda price: try_cast(price::VARCHAR AS DECIMAL(18, 2))) AS amounts
    FROM timed_baskets
)
