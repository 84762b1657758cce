WITH heavy AS (
    SELECT *, observed_at > lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) + INTERVAL 2 HOUR
                  AS opens
    FROM raw_observations WHERE traffic_volume >= 4000
)
SELECT station_id, min(observed_at) AS first_at, max(observed_at) AS last_at, count(*) AS heavy_rows,
       max(traffic_volume) AS peak_volume
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY observed_at) AS spell FROM heavy)
GROUP BY station_id, spell
