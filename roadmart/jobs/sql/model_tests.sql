-- with: raw = upsert_observations, fact_observations, dim_date, dim_weather
WITH cells(model, column_name, value) AS (
    SELECT 'stg_traffic_observations', unnest(['observation_id', 'observed_at', 'weather_key', 'traffic_volume']),
           unnest([observation_id, observed_at::VARCHAR, weather_key, traffic_volume::VARCHAR])
    FROM stg_observations
    UNION ALL SELECT 'dim_weather', 'weather_key', weather_key FROM dim_weather
    UNION ALL SELECT 'dim_date', 'date_key', date_key::VARCHAR FROM dim_date
    UNION ALL SELECT 'fct_traffic_observation', unnest(['observation_id', 'traffic_volume']),
                     unnest([observation_id, traffic_volume::VARCHAR]) FROM fact_observations
), tested(model, column_name, is_key) AS (
    VALUES ('stg_traffic_observations', 'observation_id', true), ('stg_traffic_observations', 'observed_at', false),
           ('stg_traffic_observations', 'weather_key', false), ('stg_traffic_observations', 'traffic_volume', false),
           ('dim_weather', 'weather_key', true), ('dim_date', 'date_key', true),
           ('fct_traffic_observation', 'observation_id', true), ('fct_traffic_observation', 'traffic_volume', false)
), counted AS (
    SELECT * FROM tested LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (model, column_name)
)
SELECT * REPLACE (failures::BIGINT AS failures), if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT model, column_name, 'not_null', coalesce(sum(n) FILTER (value IS NULL), 0) FROM counted GROUP BY ALL
    UNION ALL SELECT model, column_name, 'unique', count(value) FILTER (n > 1) FROM counted WHERE is_key GROUP BY ALL
    UNION ALL SELECT 'stg_traffic_observations', 'traffic_state', 'accepted_values', count(DISTINCT traffic_state)
        FROM stg_observations WHERE traffic_state NOT IN ('light', 'moderate', 'heavy')
    UNION ALL SELECT 'fct_traffic_observation', 'weather_key', 'relationships', count(weather_key)
        FROM fact_observations ANTI JOIN dim_weather USING (weather_key)
    UNION ALL SELECT 'fct_traffic_observation', 'observation_date', 'relationships', count(observation_date)
        FROM fact_observations ANTI JOIN dim_date ON date_key = observation_date
) AS results(model, column_name, test_name, failures)
