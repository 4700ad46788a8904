-- uses: clean_chain
SELECT *, 5 AS column_count
FROM (VALUES
    (0, 'start', 'the table as given', (SELECT count(*) FROM customer_profiles)),
    (1, 'remove_duplicates', 'keep first by name, age', (SELECT count(*) FROM distinct_people)),
    (2, 'handle_missing', 'name: ''Unknown''; age: median', (SELECT count(*) FROM distinct_people)),
    (3, 'standardize_text', 'name', (SELECT count(*) FROM distinct_people)),
    (4, 'validate_email', 'email: remove invalid', (SELECT count(*) FROM reachable_people)),
    (5, 'remove_outliers', 'salary by iqr', (SELECT count(*) FROM clean_chain))
) AS steps (step_no, operation, details, row_count)
