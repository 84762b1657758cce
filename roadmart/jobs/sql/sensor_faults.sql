-- with: hourly_readings
WITH suspects AS (
    SELECT station_id, hour_start, 'stuck_counter' AS fault, traffic_volume AS level FROM hourly_readings
    UNION ALL SELECT station_id, hour_start, 'dead_thermometer', 0 FROM hourly_readings WHERE temp_kelvin < 200
    UNION ALL SELECT station_id, hour_start, 'absurd_rain', 0 FROM hourly_readings WHERE rain_1h > 300
)
SELECT station_id, fault, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hours
FROM (SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY station_id, fault, level ORDER BY hour_start))
                    AS run
      FROM suspects)
GROUP BY station_id, fault, level, run HAVING fault <> 'stuck_counter' OR count(*) >= 4
