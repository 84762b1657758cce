-- with: csv_headers
SELECT file_id, source_row_number, station_id, fields[1] AS holiday, fields[2] AS temp, fields[3] AS rain_1h,
       fields[4] AS snow_1h, fields[5] AS clouds_all, fields[6] AS weather_main, fields[7] AS weather_description,
       fields[8] AS date_time, fields[9] AS traffic_volume
FROM (SELECT *, [if(cell IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan',
                             '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, cell)
                 FOR cell IN [cells[list_position(names, name)] FOR name IN required]] AS fields
      FROM csv_lines JOIN csv_headers USING (file_id)
      WHERE source_row_number >= 0 AND list_has_all(names, required))
