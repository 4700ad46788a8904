SELECT
    order_id,
    names[1] AS first_product,
    list_filter(names, lambda name, place: list_position(names, name) = place) AS products_unique,
    list_reverse(names) AS products_reversed,
    list_transform(amounts, lambda price: price * 1.1) AS prices_with_tax,
    list_filter(amounts, lambda price: price > 150) AS expensive_prices,
    coalesce(list_max(amounts) > 200, false) AS has_expensive,
    coalesce(list_min(amounts) > 0, true) AS all_positive,
    list_sort(list_distinct(names || previous)) AS either_products,
    list_sort(list_distinct(list_filter(names, lambda name: list_contains(previous, name)))) AS both_products,
    list_sort(list_distinct(list_filter(names, lambda name: NOT list_contains(previous, name)))) AS new_products,
    coalesce(list_contains(previous, names[1]), false) AS first_bought_before
FROM (
    SELECT
        order_id,
        coalesce(list_filter(products, lambda name: name IS NOT NULL), []) AS names,
        coalesce(list_filter(prices, lambda price: NOT isnan(price)), []) AS amounts,
        coalesce(if(customer_id IS NULL, NULL, lag(names) OVER (PARTITION BY customer_id ORDER BY order_id)), [])
            AS previous
    FROM basket_orders
)
