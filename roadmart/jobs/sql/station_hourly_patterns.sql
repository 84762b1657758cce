-- with: traffic_groups
SELECT station_id, hour_of_day, is_weekend, observation_count, avg_traffic_volume, median_traffic_volume,
       heavy_traffic_rate_percent
FROM traffic_groups WHERE hour_of_day IS NOT NULL AND station_id IS NOT NULL
