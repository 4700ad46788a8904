SELECT
    * REPLACE (if(isfinite(salary), salary, NULL) AS salary),
    if(regexp_full_match(registration_date, '\d{4}-\d\d-\d\d'), try_cast(registration_date AS DATE), NULL) AS registered
FROM customer_profiles
