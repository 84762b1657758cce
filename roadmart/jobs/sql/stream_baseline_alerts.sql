-- with: valid_rows, slot_rows
SELECT file_id, source_row_number, arriving.station_id, observed_at, traffic_volume, slot_mean AS usual_volume
FROM valid_rows AS arriving
JOIN (SELECT DISTINCT station_id, hour_of_day, is_weekend, slot_mean FROM slot_rows WHERE slot_size >= 5) AS usual
  ON usual.station_id = arriving.station_id AND hour_of_day = hour(observed_at)
     AND is_weekend = (isodow(observed_at) > 5)
WHERE traffic_volume < slot_mean / 2
