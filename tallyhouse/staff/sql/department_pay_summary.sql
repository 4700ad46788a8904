SELECT
    department,
    count(*) AS total_count,
    count(*) FILTER (salary > 80000) AS high_earner_count,
    round(high_earner_count * 100000 // total_count * 0.001, 2)::DECIMAL(5, 2) AS high_earner_pct,
    round(sum(shortfall) * 1000 // count(shortfall) * 0.001, 2)::DECIMAL(20, 2) AS salary_gap,
    round(sum(in_25) * 1000 // count(in_25) * 0.001, 2)::DECIMAL(20, 2) AS lower_25_mean,
    round(sum(in_50) * 1000 // count(in_50) * 0.001, 2)::DECIMAL(20, 2) AS lower_50_mean,
    round(sum(in_75) * 1000 // count(in_75) * 0.001, 2)::DECIMAL(20, 2) AS lower_75_mean
FROM (
    SELECT
        department, salary,
        if(status = 'Active', salary, NULL)::BIGINT AS active_pay,
        max(active_pay) OVER (PARTITION BY department) - active_pay AS shortfall,
        percent_rank() OVER (PARTITION BY department, salary IS NULL ORDER BY salary) AS standing,
        if(standing <= 0.25, salary, NULL) AS in_25,
        if(standing <= 0.5, salary, NULL) AS in_50,
        if(standing <= 0.75, salary, NULL) AS in_75
    FROM employees
)
GROUP BY department
