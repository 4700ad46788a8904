-- uses: finite_profiles
WITH kept AS (
    SELECT min(row_id) AS row_id, customer_id, name, email, age, salary, registration_date, country
    FROM finite_profiles GROUP BY ALL
), modes AS (
    SELECT field, value
    FROM kept UNPIVOT (value FOR field IN (customer_id, name, email, registration_date, country))
    GROUP BY field, value
    QUALIFY row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) = 1
), filled AS (
    SELECT
        row_id,
        coalesce(customer_id, (SELECT value FROM modes WHERE field = 'customer_id')) AS customer_id,
        coalesce(name, (SELECT value FROM modes WHERE field = 'name')) AS name,
        coalesce(email, (SELECT value FROM modes WHERE field = 'email')) AS email,
        coalesce(age, quantile_cont(age::DOUBLE, 0.5) OVER ()) AS age,
        coalesce(salary, quantile_cont(salary, 0.5) OVER ()) AS salary,
        coalesce(registration_date, (SELECT value FROM modes WHERE field = 'registration_date')) AS registration_date,
        coalesce(country, (SELECT value FROM modes WHERE field = 'country')) AS country
    FROM kept
)
SELECT * REPLACE (
    lower(trim(regexp_replace(name, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ')) AS name,
    lower(trim(regexp_replace(email, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ')) AS email,
    lower(trim(regexp_replace(country, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ')) AS country
)
FROM filled
