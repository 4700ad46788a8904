SELECT
    sale_id, sale_date, amount,
    sum(amount) OVER (ORDER BY sale_date NULLS FIRST)::BIGINT AS running_total,
    count(*) OVER (ORDER BY sale_date NULLS FIRST) AS cumulative_count,
    avg(amount) OVER (ORDER BY sale_date NULLS FIRST, sale_id ROWS 2 PRECEDING) AS moving_avg_3
FROM employee_sales
