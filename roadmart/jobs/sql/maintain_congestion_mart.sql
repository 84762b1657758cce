-- with: raw = upsert_observations, mart_congestion_profile
SELECT * FROM mart_congestion_profile
