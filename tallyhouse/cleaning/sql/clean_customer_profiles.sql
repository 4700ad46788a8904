-- uses: finite_profiles
WITH tidy AS (
    SELECT * REPLACE (
        array_to_string(
            list_transform(string_split(trim(name, ' '), ' '), lambda word: upper(word[1]) || lower(word[2:])), ' '
        ) AS name,
        lower(trim(email, ' ')) AS email,
        upper(trim(country, ' ')) AS country
    )
    FROM finite_profiles
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
), filled AS (
    SELECT
        customer_id,
        coalesce(name, 'Unknown') AS name,
        coalesce(email, 'no-email@example.com') AS email,
        coalesce(age, trunc(avg(age) OVER ())::INTEGER) AS age,
        coalesce(salary, avg(salary) OVER ()) AS salary,
        coalesce(registered, DATE '2024-12-31') AS registration_date,
        coalesce(country, (
            SELECT country FROM tidy WHERE country IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        )) AS country
    FROM tidy
)
SELECT * REPLACE (
    CASE WHEN age < 0 THEN 0 WHEN age > 120 THEN 120 ELSE age END AS age, if(salary < 0, 0, salary) AS salary
)
FROM filled
