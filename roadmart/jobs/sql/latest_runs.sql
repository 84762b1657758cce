-- with: record_runs
SELECT *, 'success' AS status FROM record_runs
QUALIFY row_number() OVER (ORDER BY finished_at DESC, batch_id) <= 5
