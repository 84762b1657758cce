-- with: result_entries
WITH ordered AS (
    SELECT unique_id, failed, row_number() OVER history AS place, failed <> lag(failed) OVER history AS flipped,
           count(*) FILTER (NOT failed) OVER history AS spell
    FROM result_entries WHERE starts_with(unique_id, 'test.')
    WINDOW history AS (PARTITION BY unique_id ORDER BY reported_at, report_id, position)
)
SELECT unique_id, count(*) AS runs, count(*) FILTER (failed) AS failures, count(*) FILTER (flipped) AS flips,
       max(streak) AS longest_failure_streak, arg_max(failed, place) AS failing_now
FROM (SELECT *, count(*) FILTER (failed) OVER (PARTITION BY unique_id, spell) AS streak FROM ordered)
GROUP BY unique_id
