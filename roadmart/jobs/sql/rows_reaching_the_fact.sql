-- with: latest_staged
WITH delta AS (
    SELECT * FROM latest_staged
    WHERE ingested_at > coalesce((SELECT max(ingested_at) FROM raw_observations), TIMESTAMPTZ '1900-01-01 00:00:00+00')
)
SELECT * FROM raw_observations ANTI JOIN delta USING (observation_id) UNION ALL SELECT * FROM delta
