-- with: station_marks
SELECT station_id, greatest(stored.last_event_at, reached) AS last_event_at,
       coalesce(newest_batch, stored.last_batch_id) AS last_batch_id,
       coalesce(reached > stored.last_event_at, reached IS NOT NULL) AS advanced
FROM station_marks AS stored FULL JOIN (
    SELECT station_id, max(observed_at) AS reached, last(batch_id ORDER BY ingested_at, batch_id) AS newest_batch
    FROM staged_observations GROUP BY station_id) USING (station_id)
