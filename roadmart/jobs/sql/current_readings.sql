-- with: hourly_readings
SELECT station_id, hour_start, observation_id, traffic_volume, row_count, conflicting, weather_classes
FROM hourly_readings JOIN (
    SELECT station_id, date_trunc('hour', observed_at) AS hour_start, count(*) AS row_count,
           count(DISTINCT traffic_volume) > 1 AS conflicting,
           array_to_string(list_sort(list(DISTINCT lower(weather_main))), ',') AS weather_classes
    FROM raw_observations GROUP BY station_id, hour_start) USING (station_id, hour_start)
