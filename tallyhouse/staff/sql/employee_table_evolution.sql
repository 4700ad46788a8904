SELECT * EXCLUDE (status) REPLACE (age::VARCHAR AS age), NULL::VARCHAR AS email, salary // 10 AS bonus FROM employees
