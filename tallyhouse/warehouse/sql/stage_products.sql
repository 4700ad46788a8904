-- uses: first_landed_products
SELECT
    product_id,
    coalesce(array_to_string(list_transform(
        regexp_extract_all(product_name, '[^\t-\r\x{85}\pZ]+'), lambda word: upper(word[1]) || lower(word[2:])
    ), ' '), '') AS product_name,
    category, price, cost
FROM first_landed_products AS landed
WHERE is_first AND product_id IS NOT NULL AND landed.product_name IS NOT NULL AND category IS NOT NULL
    AND price >= 0 AND cost >= 0
