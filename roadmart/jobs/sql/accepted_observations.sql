-- with: valid_rows
SELECT file_id, source_row_number, observation_id, station_id, observed_at, holiday, temp_kelvin, rain_1h, snow_1h,
       clouds_all, weather_main, weather_description, traffic_volume
FROM valid_rows
