SELECT batch_id, check_name, check_value::DOUBLE AS check_value, threshold::DOUBLE AS threshold, passed
FROM check_records
QUALIFY row_number() OVER (PARTITION BY batch_id, check_name ORDER BY recorded_at DESC) = 1
