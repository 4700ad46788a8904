-- uses: typed_feed
SELECT record_id, order_id, list_concat(
    if(day IS NULL, ['readable_date'], []),
    if(day > DATE '2024-12-31', ['not_in_future'], []),
    if(day < DATE '2020-01-01', ['not_too_old'], []),
    if(day > received_at, ['placed_before_received'], []),
    if(status = 'completed' AND amount <= 0, ['completed_is_paid'], [])
) AS violations
FROM typed_feed
WHERE len(violations) > 0
