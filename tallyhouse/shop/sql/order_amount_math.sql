-- uses: typed_feed
SELECT
    record_id,
    coalesce(money, 0)::DECIMAL(18, 2) AS amount_or_zero,
    (money::DECIMAL(28, 2) * 1.1)::DECIMAL(21, 3) AS with_tax,
    (money % 100)::DECIMAL(18, 2) AS remainder_100,
    money::DOUBLE / nullif(quantity, 0) AS per_unit,
    round(money)::BIGINT AS rounded,
    if(abs(money % 1) = 0.5 AND rounded % 2 <> 0, trunc(money)::BIGINT, rounded) AS rounded_even,
    ceil(money)::BIGINT AS rounded_up,
    floor(money)::BIGINT AS rounded_down,
    CASE WHEN money < 200 THEN 200 WHEN money > 400 THEN 400 ELSE money END::DECIMAL(18, 2) AS clamped,
    nullif(money, 0) AS non_zero,
    abs(money) AS magnitude,
    money::DOUBLE * money::DOUBLE AS squared,
    CASE WHEN money >= 0 THEN sqrt(money) END AS square_root,
    CASE WHEN money > 0 THEN ln(money) END AS natural_log,
    CASE WHEN money > 0 THEN log10(money) END AS log_base_10,
    exp(-abs(money)::DOUBLE / 100000) AS decay
FROM typed_feed
