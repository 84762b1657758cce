-- with: current_readings
SELECT station_id, sum(row_count)::BIGINT AS observation_count, min(hour_start) AS first_hour,
       max(hour_start) AS last_hour, count(*) AS observed_hours,
       date_diff('hour', first_hour, last_hour) + 1 - count(*) AS missing_hours,
       count(*) FILTER (step > 1) AS gap_count, coalesce(max(step) - 1, 0) AS longest_gap_hours
FROM (SELECT *, date_diff('hour', lag(hour_start) OVER (PARTITION BY station_id ORDER BY hour_start), hour_start) AS step
      FROM current_readings)
GROUP BY station_id
