-- with: upsert_observations
-- With unique ids and validated rows, the one test that can fail is that of unique weather keys.
WITH runs AS (
    SELECT step, count(observation_id) AS fact_rows, max(observed_at)::DATE AS max_date,
           count(DISTINCT [lower(weather_main), lower(weather_description)]) FILTER (observation_id IS NOT NULL)
               > count(DISTINCT lower(weather_main) || '|' || lower(weather_description)) AS failed
    FROM range(1, 3) AS steps(step) LEFT JOIN (
        SELECT 1 AS step, * FROM raw_observations UNION ALL SELECT 2, * FROM upsert_observations) USING (step)
    GROUP BY step
)
SELECT ['before_merge', 'after_merge'][step] AS run_name, if(failed, 'tests_failed', 'success') AS status, fact_rows,
       failed::INT AS tests_failed, arg_max(fact_rows, step) FILTER (NOT failed) OVER so_far AS reported_observations,
       arg_max(max_date, step) FILTER (NOT failed) OVER so_far AS reported_max_date
FROM runs
WINDOW so_far AS (ORDER BY step)
