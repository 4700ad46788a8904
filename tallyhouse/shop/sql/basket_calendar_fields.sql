-- uses: timed_baskets
SELECT
    order_id,
    year(moment)::INTEGER AS year,
    quarter(moment)::INTEGER AS quarter,
    month(moment)::INTEGER AS month,
    day(moment)::INTEGER AS day,
    dayofyear(moment)::INTEGER AS day_of_year,
    dayofweek(moment)::INTEGER + 1 AS day_of_week,
    weekofyear(moment)::INTEGER AS week_of_year,
    hour(moment)::INTEGER AS hour,
    minute(moment)::INTEGER AS minute,
    second(moment)::INTEGER AS second,
    epoch(moment)::BIGINT AS epoch_seconds,
    date_trunc('year', moment)::DATE AS year_start,
    date_trunc('month', moment)::DATE AS month_start,
    date_trunc('week', moment)::DATE AS week_start,
    date_trunc('hour', moment) AS hour_start,
    moment::DATE + 7 AS delivery_date,
    moment::DATE - 3 AS preparation_date,
    (moment + INTERVAL 1 MONTH)::DATE AS next_month,
    (DATE '2024-12-31' - moment::DATE)::INTEGER AS days_since_order,
    (2024 - year(moment)) * 12 + 12 - month(moment) + if(moment::DATE = last_day(moment), 0, (31 - day(moment)) / 31)
        AS months_since_order,
    strftime(moment, '%d/%m/%Y') AS date_eu,
    strftime(moment, '%m/%d/%Y') AS date_us,
    strftime(moment, '%H:%M:%S') AS time_only,
    strftime(moment, '%A, %B %d, %Y') AS date_full
FROM timed_baskets
