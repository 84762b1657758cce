-- with: record_runs, record_checks, mart_hourly_patterns, mart_weather_impact, mart_congestion_profile
SELECT 'latest_runs' AS report, row_number() OVER (ORDER BY finished_at DESC, batch_id) AS position,
       batch_id AS item, run_mode AS detail, accepted_rows::DOUBLE AS value
FROM record_runs QUALIFY position <= 5
UNION ALL
SELECT 'quality_history', row_number() OVER (ORDER BY batch_id, check_name), batch_id, check_name, check_value
FROM record_checks
UNION ALL
SELECT 'hourly', row_number() OVER (ORDER BY hour_of_day, is_weekend), hour_of_day::VARCHAR, is_weekend::VARCHAR,
       avg_traffic_volume
FROM mart_hourly_patterns
UNION ALL
SELECT 'weather', row_number() OVER (ORDER BY observation_count DESC, weather_main, weather_description),
       weather_main, weather_description, avg_traffic_volume
FROM mart_weather_impact
UNION ALL
SELECT 'congestion', row_number() OVER (ORDER BY iso_day_of_week, hour_of_day), iso_day_of_week::VARCHAR,
       hour_of_day::VARCHAR, avg_traffic_volume
FROM mart_congestion_profile
