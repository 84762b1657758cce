-- with: hourly_readings
SELECT station_id, year(hour_start)::INT AS year_number,
       (row_number() OVER (PARTITION BY station_id, year_number ORDER BY traffic_volume DESC, hour_start))::INT
           AS peak_rank,
       hour_start, traffic_volume,
       traffic_volume / nullif(sum(traffic_volume) OVER (PARTITION BY station_id, hour_start::DATE), 0) AS share_of_day
FROM hourly_readings QUALIFY peak_rank <= 30
