-- uses: order_quality_flags
SELECT
    count(*) AS total_rows,
    count(*) FILTER (is_quality_pass) AS passed_rows,
    total_rows - passed_rows AS failed_rows,
    count(*) FILTER (has_null) AS null_rows,
    count(*) FILTER (NOT is_valid_email) AS invalid_emails,
    count(*) FILTER (NOT is_valid_amount) AS invalid_amounts,
    count(*) FILTER (NOT is_valid_status) AS invalid_statuses,
    count(*) FILTER (NOT is_valid_country) AS invalid_countries,
    count(*) FILTER (NOT is_valid_date) AS invalid_dates,
    count(*) FILTER (is_future_date) AS future_dates,
    100 * passed_rows / nullif(total_rows, 0) AS score,
    CASE WHEN score >= 95 THEN 'A+' WHEN score >= 90 THEN 'A' WHEN score >= 80 THEN 'B' WHEN score >= 70 THEN 'C'
        WHEN score >= 60 THEN 'D' WHEN score >= 0 THEN 'F' END AS grade
FROM order_quality_flags
