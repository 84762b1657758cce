-- with: windows = recurring_windows, batch_rows = window_batches, loaded_rows
WITH first_stored AS (
    SELECT min(step) AS stored_in
    FROM (SELECT observation_id, 0 AS step FROM raw_observations
          UNION ALL SELECT observation_id, step FROM loaded_rows JOIN windows USING (batch))
    GROUP BY observation_id
), runs AS (
    SELECT *, (SELECT count(*) FROM first_stored WHERE stored_in = step) AS inserted_rows
    FROM verdicts JOIN windows USING (batch)
)
SELECT batch AS batch_id, status, start_at,
       (SELECT count(*) FROM feed_rows WHERE landed_at < landed_before) AS source_rows,
       window_rows, accepted_rows, rejected_rows, rejection_rate, inserted_rows,
       if(status = 'success', accepted_rows - inserted_rows, 0) AS updated_rows,
       (SELECT count(*) FROM first_stored WHERE stored_in <= step) AS warehouse_raw_rows,
       greatest(mark, if(status = 'success', max_observed_at, NULL)) AS mark_after
FROM runs
