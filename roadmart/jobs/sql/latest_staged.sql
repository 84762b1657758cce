SELECT * FROM staged_observations
QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY ingested_at DESC) = 1
