-- with: hourly_readings
SELECT station_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hours,
       sum(traffic_volume)::BIGINT AS total_volume, max(traffic_volume) AS peak_volume
FROM (SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY hour_start)) AS run
      FROM hourly_readings WHERE traffic_volume >= 4000)
GROUP BY station_id, run
