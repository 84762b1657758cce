-- with: headline_kpis, top_weather, hourly_curve
SELECT 'headline' AS panel, 1 AS position, NULL AS label, observations AS observation_count, min_date, max_date,
       avg_traffic_volume, heavy_traffic_rate AS heavy_rate, NULL AS scaled
FROM headline_kpis
UNION ALL
SELECT 'weather', (row_number() OVER (ORDER BY observation_count DESC, weather_main, weather_description))::INT,
       array_to_string([if(regexp_matches(weather_description[i - 1], '\pL'), weather_description[i],
                           upper(weather_description[i])) FOR i IN range(1, length(weather_description) + 1)], ''),
       observation_count, NULL, NULL, avg_traffic_volume, heavy_traffic_rate_percent,
       greatest(3, 100 * heavy_traffic_rate_percent / nullif(max(heavy_traffic_rate_percent) OVER (), 0))
FROM top_weather
UNION ALL
SELECT 'hour', hour_of_day, NULL, NULL, NULL, NULL, avg_traffic_volume, NULL,
       coalesce(130 * avg_traffic_volume / nullif(max(avg_traffic_volume) OVER (), 0), 0)
FROM hourly_curve
