-- with: rows_reaching_the_fact, upsert_observations
WITH facts AS (
    SELECT *, (batch_id, ingested_at) AS stamp,
           (station_id, observed_at, coalesce(holiday, ''), lower(weather_main || '|' || weather_description),
            round(temp_kelvin::DECIMAL(18, 12) - 273.15, 2), rain_1h, snow_1h, clouds_all, traffic_volume) AS content
    FROM (SELECT *, true AS is_rebuilt FROM upsert_observations UNION ALL SELECT *, false FROM rows_reaching_the_fact)
)
SELECT rebuilt.observation_id,
       CASE WHEN updated.observation_id IS NULL THEN 'missing' WHEN rebuilt.content <> updated.content THEN 'values'
            WHEN rebuilt.stamp <> updated.stamp THEN 'stamp' END AS difference,
       rebuilt.station_id, rebuilt.observed_at, rebuilt.traffic_volume AS rebuilt_volume,
       updated.traffic_volume AS incremental_volume
FROM facts AS rebuilt
LEFT JOIN facts AS updated ON updated.observation_id = rebuilt.observation_id AND NOT updated.is_rebuilt
WHERE rebuilt.is_rebuilt AND difference IS NOT NULL
