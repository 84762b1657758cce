-- with: network_mark
SELECT 'daily' AS batch, mark - INTERVAL 24 HOUR AS start_at, NULL::TIMESTAMP AS end_at,
       'infinity'::TIMESTAMPTZ AS landed_before
FROM network_mark
