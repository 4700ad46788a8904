-- uses: finite_profiles
SELECT
    row_id,
    registered AS registration_date,
    registered::TIMESTAMP AS registration_time,
    stored.age::DOUBLE AS age,
    try_cast(trunc(finite.salary) AS INTEGER) AS salary,
    list_concat(
        if(stored.registration_date IS NOT NULL AND registered IS NULL, ['registration_date'], []),
        if(stored.salary IS NOT NULL AND try_cast(trunc(finite.salary) AS INTEGER) IS NULL, ['salary'], [])
    ) AS failed_columns
FROM customer_profiles AS stored JOIN finite_profiles AS finite USING (row_id)
