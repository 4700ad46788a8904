-- uses: stage_orders
SELECT
    order_status,
    count(*) AS total_orders,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
    min(total_amount) AS min_value,
    max(total_amount) AS max_value,
    avg(total_amount)::DOUBLE AS mean_value,
    var_samp(total_amount) AS variance_value,
    stddev_samp(total_amount) AS stddev_value,
    quantile_cont(total_amount::DOUBLE, 0.25) AS p25,
    quantile_cont(total_amount::DOUBLE, 0.5) AS p50,
    quantile_cont(total_amount::DOUBLE, 0.75) AS p75,
    quantile_cont(total_amount::DOUBLE, 0.95) AS p95
FROM stage_orders
GROUP BY ALL
