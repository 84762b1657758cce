-- with: windows = backfill_window, batch_rows = window_batches, raw = raw_after_load, mart_congestion_profile
SELECT * FROM mart_congestion_profile
