-- with: hourly_readings
SELECT station_id, hour_start, traffic_volume::DOUBLE AS volume, false AS filled FROM hourly_readings
UNION ALL
SELECT station_id, hour_start + to_hours(step), traffic_volume + (following - traffic_volume) * step / span, true
FROM (SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER series) AS span,
             lead(traffic_volume) OVER series AS following
      FROM hourly_readings WINDOW series AS (PARTITION BY station_id ORDER BY hour_start))
JOIN range(1, 7) AS steps(step) ON step < span AND span <= 7
