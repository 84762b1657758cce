WITH latest AS (
    SELECT *, (SELECT count(*) FROM raw_observations AS raw WHERE raw.station_id = run_records.station_id) AS stored
    FROM run_records WHERE status = 'success'
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY finished_at DESC, batch_id) = 1
)
SELECT station_id, metric, state, value::DOUBLE AS value
FROM latest, LATERAL (
    VALUES ('traffic_ingestion_rows', 'source', source_rows), ('traffic_ingestion_rows', 'accepted', accepted_rows),
           ('traffic_ingestion_rows', 'rejected', rejected_rows),
           ('traffic_ingestion_rejection_rate', '', rejection_rate), ('traffic_warehouse_raw_rows', '', stored)
) AS gauges(metric, state, value)
