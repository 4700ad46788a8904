-- uses: order_quality_flags
SELECT
    rule_name, total, passed,
    total - passed AS failed,
    round(passed * 100000 // nullif(total, 0) * 0.001, 2)::DECIMAL(5, 2) AS pass_rate,
    if(total = passed, 'PASS', 'FAIL') AS status
FROM (
    SELECT
        count(*) AS total,
        count(COLUMNS('^(order_id|customer_id|email|amount|order_date|status|country)$')) AS "\1_not_null",
        count(*) FILTER (is_valid_email) AS email_regex,
        count(*) FILTER (is_valid_amount) AS amount_range,
        count(*) FILTER (is_valid_status) AS status_allowed,
        count(*) FILTER (is_valid_country) AS country_allowed,
        count(DISTINCT [order_id]) AS order_id_unique
    FROM order_feed JOIN order_quality_flags USING (record_id)
) UNPIVOT (passed FOR rule_name IN (COLUMNS(* EXCLUDE (total))))
