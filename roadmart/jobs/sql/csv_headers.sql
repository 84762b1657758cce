-- with: csv_lines
SELECT file_id, coalesce(cells, []) AS names,
       ['holiday', 'temp', 'rain_1h', 'snow_1h', 'clouds_all', 'weather_main', 'weather_description', 'date_time',
        'traffic_volume'] AS required
FROM csv_files LEFT JOIN (SELECT * FROM csv_lines WHERE source_row_number = -1) USING (file_id)
