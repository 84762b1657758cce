-- with: stg_observations
SELECT observation_id, station_id, observed_at, observation_date, hour_of_day, iso_day_of_week, is_weekend, holiday,
       weather_key, temp_celsius, rain_1h, snow_1h, clouds_all, traffic_volume, traffic_state, batch_id, ingested_at
FROM stg_observations
