-- with: windows = daily_window, batch_rows = window_batches, raw_after_load
SELECT observation_id, station_id, observed_at, traffic_volume, source_row_number, batch_id FROM raw_after_load
