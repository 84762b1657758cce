SELECT *, date_trunc('hour', observed_at) AS hour_start FROM raw_observations
QUALIFY row_number() OVER (
    PARTITION BY station_id, hour_start ORDER BY ingested_at DESC, source_row_number DESC, observation_id DESC) = 1
