-- uses: customer_spend
SELECT
    date_trunc('month', signup_date)::DATE AS cohort_month,
    count(*) AS customers,
    sum(spent)::DECIMAL(20, 2) AS total_revenue,
    avg(spent)::DOUBLE AS revenue_per_customer,
    count(*) FILTER (placed >= 2) AS repeat_customers,
    100 * repeat_customers / customers AS retention_pct
FROM customer_spend
GROUP BY 1
