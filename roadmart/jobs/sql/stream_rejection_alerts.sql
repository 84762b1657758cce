-- with: judged_feed
SELECT station_id, to_timestamp((floor(epoch(landed_at) / 21600) - back) * 21600) AS window_start,
       count(*) AS window_rows, count(rejection_reason) AS rejected_rows,
       count(*) FILTER (rejection_reason = 'missing_weather_classification') AS weather_rows,
       count(*) FILTER (rejection_reason = 'invalid_observation_time') AS time_rows,
       count(*) FILTER (rejection_reason = 'invalid_measurement') AS measurement_rows
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM judged_feed)
GROUP BY ALL HAVING rejected_rows >= 1 AND rejected_rows * 100 >= window_rows
