-- uses: silver_orders
SELECT customer_id, day AS order_date, sum(money)::DECIMAL(28, 2) AS revenue FROM silver_orders GROUP BY 1, 2
