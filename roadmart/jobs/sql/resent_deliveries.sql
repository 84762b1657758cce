SELECT station_id, file_id,
       first_value(file_id) OVER (PARTITION BY station_id, lines ORDER BY landed_at, file_id) AS first_file_id,
       len(lines) AS file_rows
FROM (SELECT station_id, file_id, min(landed_at) AS landed_at,
             list([source_row_number::VARCHAR, holiday, temp, rain_1h, snow_1h, clouds_all, weather_main,
                   weather_description, date_time, traffic_volume] ORDER BY source_row_number) AS lines
      FROM feed_rows GROUP BY station_id, file_id)
QUALIFY file_id <> first_file_id
