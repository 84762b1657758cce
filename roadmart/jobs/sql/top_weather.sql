-- with: mart_weather_impact
SELECT * FROM mart_weather_impact WHERE observation_count >= 100
QUALIFY row_number() OVER (ORDER BY observation_count DESC, weather_main, weather_description) <= 8
