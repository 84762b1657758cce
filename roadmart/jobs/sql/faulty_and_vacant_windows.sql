SELECT *, 'infinity'::TIMESTAMPTZ AS landed_before
FROM (VALUES ('faulty', TIMESTAMP '2024-04-09', TIMESTAMP '2024-04-10 23:00:00'),
             ('vacant', TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-31 23:00:00')) AS periods(batch, start_at, end_at)
