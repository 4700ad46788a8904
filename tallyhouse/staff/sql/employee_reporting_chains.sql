WITH RECURSIVE walk AS (
    SELECT employee_id, [employee_id] AS chain FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT report.employee_id, list_append(chain, report.employee_id)
    FROM employees AS report JOIN walk ON report.manager_id = walk.employee_id
)
SELECT
    employee_id, len(chain)::INTEGER AS level, chain[1] AS top_manager_id, array_to_string(chain, ' > ') AS path,
    coalesce(below, 0) AS total_reports
FROM walk
LEFT JOIN (SELECT employee_id, count(*) AS below FROM (SELECT unnest(chain[:-2]) AS employee_id FROM walk) GROUP BY 1)
    USING (employee_id)
