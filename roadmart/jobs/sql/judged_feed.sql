-- with: parsed_feed
SELECT * RENAME (temp AS temp_kelvin),
       CASE WHEN coalesce(weather_main, '') = '' OR coalesce(weather_description, '') = ''
                THEN 'missing_weather_classification'
            WHEN observed_at IS NULL THEN 'invalid_observation_time'
            WHEN (temp BETWEEN 0 AND 330 AND rain_1h >= 0 AND snow_1h >= 0 AND clouds_all BETWEEN 0 AND 100
                  AND traffic_volume BETWEEN 0 AND 10000) IS NOT TRUE THEN 'invalid_measurement'
       END AS rejection_reason
FROM parsed_feed
