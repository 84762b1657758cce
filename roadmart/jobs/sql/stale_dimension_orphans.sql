-- with: latest_staged
SELECT observation_id, 'dim_date' AS dimension, strftime(observed_at, '%Y-%m-%d') AS missing_key
FROM latest_staged WHERE observed_at::DATE NOT IN (SELECT observed_at::DATE FROM raw_observations)
UNION ALL
SELECT observation_id, 'dim_weather', md5(lower(weather_main || '|' || weather_description)) AS missing_key
FROM latest_staged
WHERE missing_key NOT IN (SELECT md5(lower(weather_main || '|' || weather_description)) FROM raw_observations)
