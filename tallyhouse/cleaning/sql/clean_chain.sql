-- uses: reachable_people
SELECT row_id, name, email, age, salary
FROM (
    SELECT *, quantile_cont(salary, 0.25) OVER () AS q1, quantile_cont(salary, 0.75) OVER () AS q3
    FROM reachable_people
)
WHERE salary BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
