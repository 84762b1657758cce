-- with: raw = newest_versions, stg_observations
SELECT observation_id, station_id, observed_at, weather_key, traffic_volume, traffic_state, batch_id
FROM stg_observations
