-- with: windows = backfill_window, batch_rows = window_batches, raw_after_load, network_mark
SELECT status, 'incremental' AS run_mode, (SELECT count(*) FROM feed_rows) AS source_rows, window_rows,
       accepted_rows, rejected_rows, rejection_rate, distinct_observations, min_observed_at, max_observed_at,
       (SELECT count(*) FROM raw_after_load) AS warehouse_raw_rows,
       greatest((SELECT mark FROM network_mark), if(status = 'success', max_observed_at, NULL)) AS mark_after
FROM verdicts
