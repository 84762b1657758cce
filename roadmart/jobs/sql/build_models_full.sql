-- with: fact_observations, dim_date, mart_hourly_patterns, mart_weather_impact, mart_congestion_profile
SELECT model, if(model LIKE 'stg%', 'view', 'table') AS materialized, row_count,
       if(model LIKE 'dim%', NULL, coalesce(counted, 0))::BIGINT AS observations,
       if(model[:3] IN ('stg', 'fct'), coalesce(volume, 0), NULL)::BIGINT AS volume_total
FROM (
    SELECT 'stg_traffic_observations', count(*), count(*), sum(traffic_volume) FROM stg_observations
    UNION ALL SELECT 'fct_traffic_observation', count(*), count(*), sum(traffic_volume) FROM fact_observations
    UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM dim_date
    UNION ALL SELECT 'dim_weather', count(*), NULL, NULL FROM dim_weather
    UNION ALL SELECT 'mart_hourly_patterns', count(*), sum(observation_count), NULL FROM mart_hourly_patterns
    UNION ALL SELECT 'mart_weather_impact', count(*), sum(observation_count), NULL FROM mart_weather_impact
    UNION ALL SELECT 'mart_congestion_profile', count(*), sum(observation_count), NULL FROM mart_congestion_profile
) AS totals(model, row_count, counted, volume)
