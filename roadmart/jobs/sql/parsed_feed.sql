-- with: stripped_feed
SELECT COLUMNS('^(file_id|source_row_number|station_id|landed_at|weather_.*)$'),
       coalesce(holiday, '') AS holiday,
       CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND date_time >= '0001'
            THEN TRY_CAST(date_time AS TIMESTAMP) END AS observed_at,
       CASE WHEN regexp_full_match(COLUMNS('^(temp|.*_1h|clouds_all|traffic_volume)$'),
                                   '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
            THEN TRY_CAST(COLUMNS('^(temp|.*_1h|clouds_all|traffic_volume)$') AS DOUBLE) END AS "\1"
FROM stripped_feed
