SELECT period, grain, count(*) AS observation_count, count(DISTINCT observed_at::DATE) AS observed_days,
       count(DISTINCT station_id) AS stations,
       ((20 * sum(traffic_volume) + count(*)) // (2 * count(*))) / 10 AS avg_traffic_volume,
       ((2000 * count_if(traffic_volume >= 4000) + count(*)) // (2 * count(*))) / 10 AS heavy_traffic_rate_percent
FROM raw_observations, LATERAL (
    VALUES (strftime(observed_at, '%Y-%m'), 'month'), (strftime(observed_at, '%Y'), 'year'), ('all', 'all'),
           (strftime(observed_at, '%Y-Q') || quarter(observed_at), 'quarter')) AS periods(period, grain)
GROUP BY period, grain
