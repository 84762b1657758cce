-- with: judged_feed
SELECT file_id, source_row_number, station_id, observed_at, holiday, temp_kelvin, rain_1h, snow_1h, clouds_all,
       weather_main, weather_description, traffic_volume
FROM judged_feed
