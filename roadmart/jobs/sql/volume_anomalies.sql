-- with: slot_rows
SELECT observation_id, station_id, observed_at, traffic_volume, median_volume,
       median(abs(traffic_volume - median_volume)) OVER (PARTITION BY station_id, hour_of_day, is_weekend)
           AS median_deviation,
       if(traffic_volume > median_volume, 'high', 'low') AS direction
FROM slot_rows
QUALIFY slot_size >= 8 AND median_deviation > 0 AND abs(traffic_volume - median_volume) > 5 * median_deviation
