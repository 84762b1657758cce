-- with: windows = daily_window, batch_rows = window_batches, raw = raw_after_load, mart_hourly_patterns
SELECT * FROM mart_hourly_patterns
