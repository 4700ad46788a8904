-- uses: finite_profiles
SELECT row_id, name, email, age, salary
FROM finite_profiles
QUALIFY row_id = min(row_id) OVER (PARTITION BY name, age)
