-- with: judged_feed
SELECT *, left(sha256(concat_ws('|', strftime(observed_at, '%Y-%m-%d %H:%M:%S'), holiday, temp_kelvin, rain_1h,
                                snow_1h, clouds_all, weather_main, weather_description, traffic_volume,
                                source_row_number, file_id)), 32) AS observation_id
FROM (SELECT * REPLACE (TRY_CAST(trunc(clouds_all) AS INT) AS clouds_all,
                        TRY_CAST(trunc(traffic_volume) AS INT) AS traffic_volume)
      FROM judged_feed WHERE rejection_reason IS NULL)
