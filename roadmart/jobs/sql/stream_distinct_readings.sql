-- with: valid_rows
SELECT DISTINCT station_id, observed_at, lower(COLUMNS('weather_')), traffic_volume FROM valid_rows
