-- with: loaded_rows
SELECT * FROM raw_observations ANTI JOIN loaded_rows USING (observation_id)
UNION ALL BY NAME
SELECT batch::VARCHAR AS batch_id, * EXCLUDE (batch, file_id, landed_at, rejection_reason) FROM loaded_rows
