-- with: traffic_groups, dim_weather
SELECT weather_main, weather_description, observation_count, avg_traffic_volume, avg_temp_celsius,
       heavy_traffic_rate_percent
FROM traffic_groups JOIN dim_weather USING (weather_key)
