-- uses: customer_spend
SELECT customer_segment, count(*) AS total_customers, avg(placed) AS avg_orders, avg(spent)::DOUBLE AS avg_revenue
FROM customer_spend
GROUP BY ALL
