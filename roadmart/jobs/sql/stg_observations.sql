-- with: raw = stored_observations
SELECT observation_id, station_id, observed_at, observed_at::DATE AS observation_date,
       hour(observed_at)::INT AS hour_of_day, isodow(observed_at)::INT AS iso_day_of_week,
       isodow(observed_at) > 5 AS is_weekend, nullif(holiday, '') AS holiday,
       round(temp_kelvin::DECIMAL(18, 12) - 273.15, 2)::DOUBLE AS temp_celsius, rain_1h, snow_1h, clouds_all,
       lower(COLUMNS('weather_')), md5(concat_ws('|', lower(weather_main), lower(weather_description))) AS weather_key,
       traffic_volume, ['light', 'moderate', 'heavy'][least(traffic_volume // 2000, 2) + 1] AS traffic_state,
       source_row_number, batch_id, ingested_at
FROM raw
