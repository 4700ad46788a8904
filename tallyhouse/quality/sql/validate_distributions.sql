-- uses: finite_profiles
SELECT
    column_name,
    count(value) AS value_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value,
    count(*) FILTER (value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS iqr_outliers,
    count(*) FILTER (deviation > 0 AND abs(value - mean) > 3 * deviation) AS zscore_outliers,
    coalesce(abs(mean_value - usual_mean) <= usual_mean * 0.1, false) AS mean_ok,
    coalesce(abs(stddev_value - usual_deviation) <= usual_deviation * 0.1, false) AS stddev_ok,
    if(mean_ok AND stddev_ok, 'PASS', 'FAIL') AS status
FROM (VALUES ('age', 42, 12), ('salary', 60000, 50000)) AS usual (column_name, usual_mean, usual_deviation)
LEFT JOIN (
    SELECT
        *,
        quantile_cont(value, 0.25) OVER own AS q1, quantile_cont(value, 0.75) OVER own AS q3,
        avg(value) OVER own AS mean, stddev_samp(value) OVER own AS deviation
    FROM (SELECT age::DOUBLE AS age, salary FROM finite_profiles) UNPIVOT (value FOR column_name IN (age, salary))
    WINDOW own AS (PARTITION BY column_name)
) USING (column_name)
GROUP BY column_name, usual_mean, usual_deviation
