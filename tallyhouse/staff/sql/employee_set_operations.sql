SELECT
    unnest(list_concat(
        if(salary > 85000, ['union_all'], []),
        if(age < 30, ['union_all'], []),
        if(salary > 85000 OR age < 30, ['union'], []),
        if(salary > 80000 AND age < 35, ['intersect'], []),
        if(department = 'Engineering' AND coalesce(salary, 0) <= 85000, ['except'], [])
    )) AS operation,
    employee_id, name
FROM employees
