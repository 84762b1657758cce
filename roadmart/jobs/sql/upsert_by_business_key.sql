SELECT station_id, observed_at, weather_main, weather_description, observation_id, traffic_volume, batch_id,
       count(*) OVER reading - 1 AS replaced_rows
FROM (SELECT * REPLACE (lower(weather_main) AS weather_main, lower(weather_description) AS weather_description)
      FROM (SELECT *, false AS staged FROM raw_observations UNION ALL SELECT *, true FROM staged_observations))
WINDOW reading AS (PARTITION BY station_id, observed_at, weather_main, weather_description)
QUALIFY row_number() OVER (
    reading ORDER BY ingested_at DESC, staged DESC, source_row_number DESC, observation_id DESC) = 1
