-- with: arrival_marks
SELECT lookback_hours, count(observation_id) AS accepted_rows,
       count(*) FILTER (observed_at < mark - to_hours(lookback_hours)) AS missed_rows,
       count(DISTINCT station_id) FILTER (observed_at < mark - to_hours(lookback_hours)) AS stations_affected
FROM unnest([0, 24, 72, 168, 720]) AS choices(lookback_hours) LEFT JOIN arrival_marks ON true
GROUP BY lookback_hours
