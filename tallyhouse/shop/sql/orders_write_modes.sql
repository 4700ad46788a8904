SELECT
    unnest([1, 2, 3, 4, 5]) AS step_no,
    unnest(['overwrite', 'overwrite', 'append', 'ignore', 'error']) AS write_mode,
    unnest(['written', 'written', 'written', 'skipped', 'refused']) AS outcome,
    unnest([done, total - done, total, total, total]) AS row_count,
    unnest([done, 0, done, done, done]) AS completed_rows
FROM (SELECT count(*) AS total, count(*) FILTER (status = 'completed') AS done FROM order_feed)
