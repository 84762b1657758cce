-- with: record_runs
SELECT *, CASE WHEN stored_rows > 0 AND accepted_rows IS NULL THEN 'rows_without_run'
               WHEN attempts = 0 THEN 'checks_without_run' WHEN accepted_rows IS NULL THEN 'never_succeeded'
               WHEN checks < 3 THEN 'checks_missing' ELSE 'ok' END AS finding
FROM (SELECT id AS batch_id, (SELECT count(*) FROM raw_observations WHERE batch_id = id) AS stored_rows,
             (SELECT count(DISTINCT finished_at) FROM run_records WHERE batch_id = id) AS attempts,
             (SELECT count(DISTINCT check_name) FROM check_records WHERE batch_id = id) AS checks,
             (SELECT accepted_rows FROM record_runs WHERE batch_id = id) AS accepted_rows
      FROM (SELECT batch_id AS id FROM raw_observations UNION SELECT batch_id FROM run_records
            UNION SELECT batch_id FROM check_records))
