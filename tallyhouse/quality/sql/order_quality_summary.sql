-- uses: order_quality_rules
SELECT
    count(*) AS total_rules,
    count(*) FILTER (status = 'PASS') AS rules_passed,
    total_rules - rules_passed AS rules_failed,
    round(rules_passed * 100000 // total_rules * 0.001, 2)::DECIMAL(5, 2) AS rule_pass_rate,
    sum(failed)::BIGINT AS failed_rows,
    round((sum(pass_rate) * 1000)::BIGINT // total_rules * 0.001, 2)::DECIMAL(5, 2) AS mean_pass_rate,
    coalesce((list(rule_name ORDER BY failed DESC, rule_name) FILTER (failed > 0))[:5], []) AS worst_rules
FROM order_quality_rules
