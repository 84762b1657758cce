-- with: stg_observations
SELECT DISTINCT weather_key, weather_main, weather_description FROM stg_observations
