SELECT hour(observed_at)::INT AS hour_of_day,
       ((2 * sum(traffic_volume) + count(*)) // (2 * count(*)))::DOUBLE AS avg_traffic_volume
FROM raw_observations GROUP BY ALL
