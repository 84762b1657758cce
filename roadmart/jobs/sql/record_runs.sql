SELECT * EXCLUDE (status) REPLACE (rejection_rate::DOUBLE AS rejection_rate)
FROM run_records WHERE status = 'success'
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY finished_at) = 1
