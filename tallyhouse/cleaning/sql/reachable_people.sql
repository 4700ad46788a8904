-- uses: distinct_people
SELECT * REPLACE (
    lower(trim(regexp_replace(coalesce(name, 'Unknown'), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ')) AS name,
    coalesce(age, (SELECT quantile_cont(age::DOUBLE, 0.5) FROM distinct_people)) AS age
)
FROM distinct_people
WHERE regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
