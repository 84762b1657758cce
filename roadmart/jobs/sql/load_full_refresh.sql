-- with: batch_rows = whole_feed_batch, verdicts, network_mark
WITH stored AS (
    SELECT observed_at FROM valid_rows WHERE (SELECT status FROM verdicts) = 'success'
    UNION ALL
    SELECT observed_at FROM raw_observations WHERE (SELECT status FROM verdicts) <> 'success'
)
SELECT status, (SELECT count(*) FROM feed_rows) AS source_rows, window_rows, accepted_rows, rejected_rows,
       rejection_rate, (SELECT count(*) FROM stored) AS warehouse_raw_rows,
       (SELECT min(observed_at) FROM stored) AS warehouse_min_at,
       (SELECT max(observed_at) FROM stored) AS warehouse_max_at,
       greatest((SELECT mark FROM network_mark), if(status = 'success', max_observed_at, NULL)) AS mark_after
FROM verdicts
