SELECT
    record_id,
    CASE WHEN known < 200 THEN 'Low' WHEN known < 400 THEN 'Medium' WHEN known >= 400 THEN 'High' END
        AS amount_category,
    known * CASE WHEN status IS DISTINCT FROM 'completed' THEN 0 WHEN country = 'USA' THEN 0.15
        WHEN country = 'UK' THEN 0.10 ELSE 0.05 END AS discount_amount,
    {'username': pieces[1], 'domain': pieces[2]} AS email_parts
FROM (
    SELECT *, if(isnan(amount), NULL, amount) AS known, string_split(nullif(email, ''), '@') AS pieces FROM order_feed
)
