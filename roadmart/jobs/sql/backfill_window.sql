SELECT 'backfill' AS batch, TIMESTAMP '2024-01-20' AS start_at, TIMESTAMP '2024-01-28 23:00:00' AS end_at,
       'infinity'::TIMESTAMPTZ AS landed_before
