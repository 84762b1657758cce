-- Each stored row with the statistics of its station, hour of day and weekend flag.
SELECT *, avg(traffic_volume) OVER slot AS slot_mean, median(traffic_volume) OVER slot AS median_volume,
       count(*) OVER slot AS slot_size
FROM (SELECT *, hour(observed_at) AS hour_of_day, isodow(observed_at) > 5 AS is_weekend FROM raw_observations)
WINDOW slot AS (PARTITION BY station_id, hour_of_day, is_weekend)
