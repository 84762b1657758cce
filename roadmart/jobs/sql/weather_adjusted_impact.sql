-- with: slot_rows
SELECT lower(weather_main) AS weather_main, count(*) AS observation_count, count(DISTINCT station_id) AS stations,
       avg(traffic_volume) AS avg_traffic_volume, avg(slot_mean) AS avg_expected_volume,
       avg(traffic_volume) / nullif(avg(slot_mean), 0) AS volume_index
FROM slot_rows GROUP BY 1
