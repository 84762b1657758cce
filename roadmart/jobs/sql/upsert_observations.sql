SELECT * EXCLUDE (staged)
         REPLACE (first(source_row_number) OVER (PARTITION BY observation_id ORDER BY staged, ingested_at)
                  AS source_row_number)
FROM (SELECT *, false AS staged FROM raw_observations UNION ALL SELECT *, true FROM staged_observations)
QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY staged DESC, ingested_at DESC) = 1
