-- with: parsed_feed
WITH fields(field, high) AS (
    VALUES ('holiday', NULL), ('temp', 330), ('rain_1h', 'inf'::DOUBLE), ('snow_1h', 'inf'), ('clouds_all', 100),
           ('weather_main', NULL), ('weather_description', NULL), ('date_time', NULL), ('traffic_volume', 10000)
), cells AS (
    SELECT cell.*
    FROM stripped_feed AS text JOIN parsed_feed AS typed USING (file_id, source_row_number), LATERAL (
        VALUES ('holiday', text.holiday, text.holiday, NULL),
               ('temp', text.temp, NULL, typed.temp),
               ('rain_1h', text.rain_1h, NULL, typed.rain_1h),
               ('snow_1h', text.snow_1h, NULL, typed.snow_1h),
               ('clouds_all', text.clouds_all, NULL, typed.clouds_all),
               ('weather_main', text.weather_main, text.weather_main, NULL),
               ('weather_description', text.weather_description, text.weather_description, NULL),
               ('date_time', text.date_time, typed.observed_at::VARCHAR, NULL),
               ('traffic_volume', text.traffic_volume, NULL, typed.traffic_volume)
    ) AS cell(field, given, label, number)
), states AS (
    SELECT *, CASE WHEN cells.field IS NULL THEN NULL WHEN coalesce(given, '') = '' THEN 'missing'
                   WHEN label IS NULL AND number IS NULL THEN 'unparsable'
                   WHEN number < 0 OR number > high THEN 'out_of_range' ELSE 'valid' END AS state
    FROM fields LEFT JOIN cells USING (field)
)
SELECT field, count(*) FILTER (state = 'missing') AS missing_rows,
       count(*) FILTER (state = 'unparsable') AS unparsable_rows,
       count(*) FILTER (state = 'out_of_range') AS out_of_range_rows,
       count(*) FILTER (state = 'valid') AS valid_rows,
       count(DISTINCT (label, number)) FILTER (state = 'valid') AS distinct_values,
       min(number) FILTER (state = 'valid') AS min_value, max(number) FILTER (state = 'valid') AS max_value
FROM states GROUP BY field
