-- with: traffic_groups
SELECT hour_of_day, is_weekend, observation_count, avg_traffic_volume, median_traffic_volume,
       heavy_traffic_rate_percent
FROM traffic_groups WHERE hour_of_day IS NOT NULL AND station_id IS NULL AND iso_day_of_week IS NULL
