-- with: traffic_groups
SELECT station_id, observation_date, observation_count, avg_traffic_volume, peak_traffic_volume, heavy_rows
FROM traffic_groups WHERE observation_date IS NOT NULL
