-- with: station_marks
SELECT station_id, last_event_at, latest_stored_at,
       CASE WHEN last_event_at IS NULL THEN 'unset'
            WHEN latest_stored_at IS NULL THEN 'no_rows'
            WHEN last_event_at > latest_stored_at + INTERVAL 24 HOUR THEN 'ahead'
            WHEN last_event_at < latest_stored_at THEN 'behind'
            ELSE 'ok' END AS finding
FROM station_marks
FULL JOIN (SELECT station_id, max(observed_at) AS latest_stored_at FROM raw_observations GROUP BY ALL)
    USING (station_id)
