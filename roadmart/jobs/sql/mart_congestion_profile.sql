-- with: traffic_groups
SELECT iso_day_of_week, hour_of_day, is_weekend, observation_count, avg_traffic_volume, heavy_traffic_rate_percent,
       peak_traffic_volume
FROM traffic_groups WHERE iso_day_of_week IS NOT NULL
