SELECT count(*) AS observations, min(observed_at)::DATE AS min_date, max(observed_at)::DATE AS max_date,
       ((2 * sum(traffic_volume) + count(*)) // (2 * count(*)))::DOUBLE AS avg_traffic_volume,
       ((2000 * sum((traffic_volume >= 4000)::INT) + count(*)) // (2 * count(*))) / 10 AS heavy_traffic_rate
FROM raw_observations
