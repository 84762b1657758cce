-- with: batch_rows = file_batches, loaded_rows
SELECT observation_id, file_id, source_row_number, station_id, observed_at, weather_main, traffic_volume
FROM loaded_rows
