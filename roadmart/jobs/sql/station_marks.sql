SELECT * FROM load_marks WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY feed_name) = 1
