-- with: judged_feed
SELECT file_id, source_row_number, 'audit' AS batch_id, station_id, observed_at, temp_kelvin, rain_1h, snow_1h,
       clouds_all, traffic_volume, rejection_reason
FROM judged_feed WHERE rejection_reason IS NOT NULL
