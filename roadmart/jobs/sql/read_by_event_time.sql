-- with: upsert_observations
SELECT CASE WHEN year(observed_at) < 2024 THEN 'history'
            WHEN observed_at < TIMESTAMP '2024-02-01' THEN 'month'
            ELSE 'recent' END AS period, *
FROM upsert_observations
UNION ALL
SELECT 'night', * FROM upsert_observations
WHERE observed_at BETWEEN TIMESTAMP '2024-01-31 22:00:00' AND TIMESTAMP '2024-02-01 05:00:00'
