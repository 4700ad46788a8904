SELECT department, unnest(['USA', 'UK', 'Germany']) AS country, unnest(counts) AS employee_count
FROM (
    SELECT department, [
        count(*) FILTER (country = 'USA'), count(*) FILTER (country = 'UK'), count(*) FILTER (country = 'Germany')
    ] AS counts
    FROM employees
    GROUP BY department
)
