-- uses: finite_profiles
SELECT
    row_id,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence,
    salary < lower_fence OR salary > upper_fence AS is_outlier,
    CASE WHEN salary < lower_fence THEN lower_fence WHEN salary > upper_fence THEN upper_fence ELSE salary END
        AS salary_capped,
    coalesce(NOT is_outlier, false) AS kept_iqr,
    coalesce(abs(salary - mean) < 3 * deviation, false) AS kept_zscore
FROM (
    SELECT
        *,
        quantile_cont(salary, 0.25) OVER () AS q1, quantile_cont(salary, 0.75) OVER () AS q3,
        avg(salary) OVER () AS mean, stddev_samp(salary) OVER () AS deviation
    FROM finite_profiles
)
