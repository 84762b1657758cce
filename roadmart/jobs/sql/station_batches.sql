-- with: judged_feed, station_marks
SELECT stations.station_id AS batch, file_id, source_row_number
FROM (SELECT DISTINCT station_id FROM feed_rows) AS stations
LEFT JOIN station_marks USING (station_id)
LEFT JOIN judged_feed ON judged_feed.station_id = stations.station_id
     AND (last_event_at IS NULL OR observed_at >= last_event_at - INTERVAL 24 HOUR)
