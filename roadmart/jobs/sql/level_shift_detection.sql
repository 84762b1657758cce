-- with: slot_rows
WITH days AS (
    SELECT station_id, observed_at::DATE AS shift_date, sum(traffic_volume) / sum(slot_mean) AS level
    FROM slot_rows GROUP BY ALL HAVING sum(slot_mean) > 0
), splits AS (
    SELECT station_id, shift_date, count(*) OVER earlier AS days_before, count(*) OVER later AS days_after,
           avg(level) OVER earlier AS index_before, avg(level) OVER later AS index_after,
           days_before * var_pop(level) OVER earlier + days_after * var_pop(level) OVER later AS cost
    FROM days
    WINDOW earlier AS (PARTITION BY station_id ORDER BY shift_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY station_id ORDER BY shift_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), best AS (
    SELECT * FROM splits WHERE days_before >= 5 AND days_after >= 5 AND days_before + days_after >= 14
    QUALIFY cost <= min(cost) OVER (PARTITION BY station_id) + 1e-12
)
SELECT station_id, days_before + days_after AS observed_days, shift_date, index_before, index_after
FROM best QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY shift_date) = 1
