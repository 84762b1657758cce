-- with: raw = stored_observations
SELECT date_key, day(date_key)::INT AS day_of_month, month(date_key)::INT AS month_number,
       quarter(date_key)::INT AS quarter_number, year(date_key)::INT AS year_number,
       isodow(date_key)::INT AS iso_day_of_week, isodow(date_key) > 5 AS is_weekend
FROM (SELECT DISTINCT observed_at::DATE AS date_key FROM raw)
