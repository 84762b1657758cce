-- with: windows = faulty_and_vacant_windows, batch_rows = window_batches, loaded_rows, network_mark
SELECT batch AS batch_id, status, window_rows, rejected_rows, rejection_rate,
       if(status = 'empty', NULL, rejected_rows) AS quarantined_rows,
       count(*) FILTER (status = 'success') OVER so_far AS ledger_rows,
       3 * count(*) FILTER (status = 'success') OVER so_far AS check_rows,
       (SELECT count(*) FROM raw_observations) + (
           SELECT count(*) FROM loaded_rows ANTI JOIN raw_observations USING (observation_id)
           WHERE loaded_rows.batch <= verdicts.batch) AS warehouse_raw_rows,
       greatest((SELECT mark FROM network_mark),
                max(max_observed_at) FILTER (status = 'success') OVER so_far) AS mark_after
FROM verdicts
WINDOW so_far AS (ORDER BY batch)
