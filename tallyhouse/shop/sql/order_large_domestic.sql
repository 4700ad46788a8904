-- uses: first_profiles
SELECT record_id, order_id, customer_id, country, amount, salary / 365 AS daily_income
FROM order_feed JOIN first_profiles USING (customer_id)
WHERE lower(trim(regexp_replace(country, '[\s\p{Z}]+', ' ', 'g')))
        = nullif(lower(trim(regexp_replace(home_country, '[\s\p{Z}]+', ' ', 'g'))), '')
    AND isfinite(amount) AND isfinite(salary) AND salary > 0 AND amount > salary / 365
