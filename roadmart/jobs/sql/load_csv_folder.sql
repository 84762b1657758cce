-- with: feed = csv_scan, batch_rows = whole_feed_batch, loaded_rows
SELECT observation_id, station_id, observed_at, holiday, temp_kelvin, rain_1h, snow_1h, clouds_all, weather_main,
       weather_description, traffic_volume, source_row_number, 'initial' AS batch_id
FROM loaded_rows
