WITH readings AS (
    SELECT *, observed_at::DATE AS on_date, isodow(observed_at) AS week_day, hour(observed_at) AS day_hour
    FROM raw_observations
), holidays AS (
    SELECT DISTINCT holiday AS name, on_date FROM readings WHERE holiday <> ''
), compared AS (
    SELECT * FROM readings JOIN (
        SELECT station_id, week_day, day_hour, avg(traffic_volume) AS usual
        FROM readings ANTI JOIN holidays USING (on_date) GROUP BY ALL) USING (station_id, week_day, day_hour)
)
SELECT name AS holiday, count(DISTINCT on_date) AS holiday_dates, count(usual) AS compared_rows,
       avg(traffic_volume) AS avg_traffic_volume, avg(usual) AS avg_usual_volume
FROM holidays LEFT JOIN compared USING (on_date) GROUP BY name
