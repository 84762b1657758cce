-- with: stg_observations
-- Exactly rounded figures for each grouping that a mart or report uses; columns outside it are null.
SELECT station_id, iso_day_of_week, hour_of_day, is_weekend, observation_date, weather_key,
       count(*) AS observation_count,
       ((20 * sum(traffic_volume) + count(*)) // (2 * count(*))) / 10 AS avg_traffic_volume,
       ((2000 * count_if(traffic_volume >= 4000) + count(*)) // (2 * count(*))) / 10 AS heavy_traffic_rate_percent,
       median(traffic_volume) AS median_traffic_volume, max(traffic_volume) AS peak_traffic_volume,
       count(*) FILTER (traffic_volume >= 4000) AS heavy_rows, sum((temp_celsius * 100)::BIGINT) AS hundredths,
       sign(hundredths) * ((abs(hundredths) + 5 * count(*)) // (10 * count(*))) / 10 AS avg_temp_celsius
FROM stg_observations
GROUP BY GROUPING SETS (
    (hour_of_day, is_weekend), (station_id, hour_of_day, is_weekend), (iso_day_of_week, hour_of_day, is_weekend),
    (station_id, observation_date), (weather_key))
