-- with: hourly_readings
SELECT station_id, hour_start, traffic_volume,
       avg(traffic_volume) OVER (series RANGE INTERVAL 23 HOUR PRECEDING) AS avg_24h,
       avg(traffic_volume) OVER (series RANGE INTERVAL 167 HOUR PRECEDING) AS avg_168h,
       count(*) OVER (series RANGE INTERVAL 167 HOUR PRECEDING) AS hours_168h,
       max(traffic_volume) OVER (series RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 168 HOUR PRECEDING)
           AS volume_week_before
FROM hourly_readings
WINDOW series AS (PARTITION BY station_id ORDER BY hour_start)
