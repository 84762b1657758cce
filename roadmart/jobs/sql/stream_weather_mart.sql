-- with: valid_rows
SELECT weather_main, weather_description, count(*) AS observation_count,
       ((20 * sum(traffic_volume) + count(*)) // (2 * count(*))) / 10 AS avg_traffic_volume,
       sign(sum(hundredths)) * ((abs(sum(hundredths)) + 5 * count(*)) // (10 * count(*))) / 10 AS avg_temp_celsius,
       ((2000 * count_if(traffic_volume >= 4000) + count(*)) // (2 * count(*))) / 10 AS heavy_traffic_rate_percent
FROM (SELECT lower(COLUMNS('weather_')), traffic_volume,
             (round(temp_kelvin::DECIMAL(18, 12) - 273.15, 2) * 100)::BIGINT AS hundredths
      FROM valid_rows)
GROUP BY weather_main, weather_description
