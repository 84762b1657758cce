-- with: parsed_feed
SELECT * REPLACE (coalesce(failing_rows, 0)::BIGINT AS failing_rows), if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'not_null', 'observed_at', count(*), count(*) FROM parsed_feed WHERE observed_at IS NULL
    UNION ALL SELECT 'not_null', 'traffic_volume', count(*), count(*) FROM parsed_feed WHERE traffic_volume IS NULL
    UNION ALL SELECT 'not_null', 'weather_main', count(*), count(*) FROM parsed_feed WHERE weather_main IS NULL
    UNION ALL SELECT 'unique', 'station_id,observed_at', count(*), sum(n) FROM (
        SELECT count(*) AS n FROM parsed_feed WHERE observed_at IS NOT NULL
        GROUP BY station_id, observed_at HAVING n > 1)
    UNION ALL SELECT 'accepted_values', 'weather_main', count(DISTINCT lower(weather_main)), count(*)
        FROM parsed_feed WHERE lower(weather_main) NOT IN (
            'fair', 'cloudy', 'mizzle', 'showers', 'tempest', 'snowfall', 'slush', 'murk')
    UNION ALL SELECT 'relationships', 'station_id', count(*), count(*)
        FROM parsed_feed ANTI JOIN load_marks USING (station_id)
) AS results(test_name, column_name, failures, failing_rows)
