-- with: feed = delivered_feed
SELECT COLUMNS('^(file_id|source_row_number|station_id|landed_at)$'),
       CASE WHEN COLUMNS('^(holiday|temp|.*_1h|clouds_all|weather_.*|date_time|traffic_volume)$') NOT IN (
                '', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan',
                '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
            THEN regexp_replace(COLUMNS('^(holiday|temp|.*_1h|clouds_all|weather_.*|date_time|traffic_volume)$'),
                                '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
       END AS "\1"
FROM feed
