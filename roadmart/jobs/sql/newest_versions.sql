SELECT * EXCLUDE (staged)
FROM (SELECT *, false AS staged FROM raw_observations UNION ALL SELECT *, true FROM staged_observations)
QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY ingested_at DESC, staged DESC) = 1
