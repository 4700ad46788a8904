SELECT department, country, count(*) AS employee_count, avg(salary) AS avg_salary, max(salary) AS max_salary
FROM employees
WHERE status = 'Active'
GROUP BY ALL
HAVING employee_count > 5
