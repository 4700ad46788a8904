-- uses: typed_feed
SELECT
    row_number() OVER (ORDER BY quantity DESC NULLS LAST, amount DESC, record_id)::INTEGER AS result_no,
    record_id, order_id, customer_id, day AS order_date, country, quantity, amount
FROM typed_feed
WHERE (status = 'completed' OR channel = 'Store') AND country IN ('USA', 'UK')
    AND (email LIKE '%mail%' OR email LIKE '%.example') AND amount BETWEEN 100 AND 500 AND year(day) = 2024
ORDER BY result_no
LIMIT 20 OFFSET 20
