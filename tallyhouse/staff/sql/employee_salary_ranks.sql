SELECT
    employee_id, department, salary,
    row_number() OVER (peers ORDER BY salary DESC, employee_id) AS row_num,
    rank() OVER (peers ORDER BY salary DESC) AS salary_rank,
    dense_rank() OVER (peers ORDER BY salary DESC) AS dense_salary_rank,
    ntile(4) OVER (peers ORDER BY salary DESC, employee_id)::INTEGER AS quartile,
    ['Top 25%', 'Top 50%', 'Top 75%', 'Bottom 25%'][quartile] AS salary_bracket,
    percent_rank() OVER (peers ORDER BY salary) AS relative_rank,
    cume_dist() OVER (peers ORDER BY salary) AS share_at_or_below,
    salary * count(*) OVER peers > sum(salary) OVER peers AS above_average
FROM employees
WHERE status = 'Active' AND salary IS NOT NULL
WINDOW peers AS (PARTITION BY department)
