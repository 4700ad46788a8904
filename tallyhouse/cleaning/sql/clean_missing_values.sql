SELECT
    row_id,
    list_count([
        customer_id, name, email, age::VARCHAR, if(isnan(salary), NULL, salary)::VARCHAR, registration_date, country
    ])::INTEGER AS filled_count,
    filled_count = 7 AS kept_any,
    filled_count > 0 AS kept_all,
    filled_count >= 5 AS kept_thresh,
    customer_id IS NOT NULL AND email IS NOT NULL AS kept_subset,
    last_value(age IGNORE NULLS) OVER (ORDER BY customer_id NULLS FIRST, row_id) AS age_forward,
    last_value(age IGNORE NULLS) OVER (ORDER BY customer_id DESC NULLS LAST, row_id DESC) AS age_backward
FROM customer_profiles
