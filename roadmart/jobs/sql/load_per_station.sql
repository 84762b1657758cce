-- with: batch_rows = station_batches, raw_after_load
SELECT batch AS station_id, status, last_event_at - INTERVAL 24 HOUR AS start_at,
       window_rows, accepted_rows, rejected_rows,
       (SELECT count(*) FROM raw_after_load WHERE raw_after_load.station_id = batch) AS warehouse_raw_rows,
       greatest(last_event_at, if(status = 'success', max_observed_at, NULL)) AS mark_after
FROM verdicts LEFT JOIN station_marks ON station_marks.station_id = batch
