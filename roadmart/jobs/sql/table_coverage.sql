SELECT count(*) AS warehouse_raw_rows, min(observed_at) AS warehouse_min_at, max(observed_at) AS warehouse_max_at
FROM raw_observations
