SELECT
    staff.employee_id, staff.name, staff.department, staff.salary,
    count(sale_id) AS total_sales,
    coalesce(sum(amount), 0)::BIGINT AS total_revenue,
    manager.name AS manager_name,
    manager.salary AS manager_salary,
    coalesce(staff.salary > manager.salary, false) AS earns_more_than_manager
FROM employees AS staff
LEFT JOIN employees AS manager ON staff.manager_id = manager.employee_id
LEFT JOIN employee_sales ON staff.employee_id = employee_sales.employee_id
WHERE staff.status = 'Active'
GROUP BY ALL
