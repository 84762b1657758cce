-- with: arrival_marks
SELECT station_id, min(observed_at) AS start_at, max(observed_at) AS end_at, count(*) AS missed_rows,
       count(DISTINCT file_id) AS files
FROM (SELECT *, observed_at::DATE - (dense_rank() OVER (PARTITION BY station_id ORDER BY observed_at::DATE))::INT AS run
      FROM arrival_marks WHERE observed_at < mark - INTERVAL 24 HOUR)
GROUP BY station_id, run
