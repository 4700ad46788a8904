-- uses: typed_feed
SELECT
    [
        'country+category+channel', 'country+category', 'country+channel', 'country', 'category+channel', 'category',
        'channel', 'total'
    ][grouping(country, category, channel) + 1] AS grouped_by,
    country, category, channel,
    grouping(country, category, channel) IN (0, 1, 3, 7) AS in_rollup,
    count(*) AS orders,
    coalesce(sum(money), 0)::DECIMAL(28, 2) AS revenue
FROM typed_feed
GROUP BY CUBE (country, category, channel)
HAVING count(*) > 0
